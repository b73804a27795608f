"""From filed XBRL facts to a wide panel of 23 statement metrics.

The fact table is the largest input and one conglomerate filer holds a large
share of it, so every step is an aggregation with a map-side partial
aggregate (``min``, ``max`` of a struct, ``count``) rather than a window over
raw facts: hot companies are combined inside each task before any shuffle.
The metric catalogue is a user-replaceable table of a few dozen tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.columns import pad_id
from pitlake.schemas import METRICS, PERIODIC_FORMS, PREFERRED_UNITS

NO_FUNDAMENTALS = "no fundamentals"

FILING_COLUMNS = ["cik", "tag", "unit", "list_pos", "period_start", "period_end", "value", "form", "filed"]


def _unit_rank(units=PREFERRED_UNITS) -> F.Column:
    expr = None
    for i, u in enumerate(units):
        expr = F.when(F.col("unit") == u, F.lit(i)) if expr is None else expr.when(F.col("unit") == u, F.lit(i))
    return expr


def preferred_units(facts: DataFrame, taxonomy: str = "us-gaap", units=PREFERRED_UNITS) -> DataFrame:
    """Per ``(cik, tag)`` the first unit of ``units`` it has any fact in, before any filter."""
    ranked = facts.where((F.col("taxonomy") == taxonomy) & F.col("unit").isin(*units)).select(
        "cik", "tag", _unit_rank(units).alias("rank")
    )
    best = ranked.groupBy("cik", "tag").agg(F.min("rank").alias("rank"))
    pick = F.element_at(F.array(*[F.lit(u) for u in units]), F.col("rank") + 1)
    return best.select("cik", "tag", pick.alias("unit"))


def filtered_filings(
    facts: DataFrame,
    units: DataFrame,
    taxonomy: str = "us-gaap",
    forms=PERIODIC_FORMS,
) -> DataFrame:
    """Usable facts: preferred unit, periodic forms only, both dates present; NULL values kept."""
    usable = facts.where(
        (F.col("taxonomy") == taxonomy)
        & F.col("form").isin(*forms)
        & F.col("filed").isNotNull()
        & F.col("period_end").isNotNull()
    )
    return usable.join(units, ["cik", "tag", "unit"], "left_semi").select(*FILING_COLUMNS)


def latest_by_unit(facts: DataFrame, *more: Column, taxonomy: str = "us-gaap", units=PREFERRED_UNITS, forms=PERIODIC_FORMS) -> DataFrame:
    """Per ``(cik, tag, unit, period_end, form)`` the most recently filed usable fact, as column ``f`` (ties: larger list_pos).

    Every fact of a candidate unit keeps its group, usable or not, so that
    later steps can tell which units a company used for a tag before any
    form or date filter. ``more`` are further aggregates, which may use the column ``usable``.
    """
    usable = F.col("form").isin(*forms) & F.col("filed").isNotNull() & F.col("period_end").isNotNull()
    cands = facts.where((F.col("taxonomy") == taxonomy) & F.col("unit").isin(*units)).withColumn("usable", usable)
    latest = F.max(F.when(F.col("usable"), F.struct("filed", "list_pos", "value"))).alias("f")
    return cands.groupBy("cik", "tag", "unit", "period_end", "form").agg(latest, *more)


def latest_filings(groups: DataFrame, units=PREFERRED_UNITS) -> DataFrame:
    """Per ``(cik, tag, period_end, form)`` the latest fact in the company's preferred unit for the tag.

    ``groups`` comes from :func:`latest_by_unit`, so the facts are read once; its further columns are kept. A company has a few hundred periods
    and forms per tag, which bounds the window.
    """
    best = F.min(_unit_rank(units)).over(Window.partitionBy("cik", "tag"))
    kept = groups.withColumn("best", best).where((_unit_rank(units) == F.col("best")) & F.col("f").isNotNull())
    more = [c for c in groups.columns if c not in ("cik", "tag", "unit", "period_end", "form", "f")]
    return kept.select("cik", "tag", "period_end", "form", "f.filed", "f.value", "unit", "f.list_pos", *more)


def alias_resolution(latest: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per ``(cik, metric)`` the highest-priority catalogue tag that has any latest fact.

    One tag serves a company's whole history; periods reported only under
    another alias are not used.
    """
    tags = latest.select("cik", "tag").distinct()
    cands = tags.join(catalogue.select("tag", "metric", "priority"), "tag")
    best = cands.groupBy("cik", "metric").agg(F.min(F.struct("priority", "tag")).alias("p"))
    return best.select("cik", "metric", F.col("p.tag").alias("tag"), F.col("p.priority").cast("int").alias("priority"))


def metric_facts(latest: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The latest facts of each company's resolved tags (see :func:`alias_resolution`), with their ``metric``."""
    named = latest.join(catalogue.select("tag", "metric", "priority"), "tag")
    chosen = F.min(F.struct("priority", "tag")).over(Window.partitionBy("cik", "metric"))  # a few periods and aliases
    return named.withColumn("chosen", chosen).where(F.col("tag") == F.col("chosen.tag")).drop("chosen", "priority")


def fundamentals_panel(facts: DataFrame, requests: DataFrame, metrics=METRICS) -> DataFrame:
    """Wide panel: one row per ``(ticker, cik, filing_date, period_end, form)``.

    ``facts`` comes from :func:`metric_facts`. Each metric holds its resolved tag's latest fact for that period end and
    form, filed that day.  The pivot runs per company before the request
    join, and two tickers of one company both receive its rows. All filings of a company's period come to one task,
    so that :func:`pitlake.operators.fundamentals.period_collapse` can combine them before it shuffles.
    """
    by_period = facts.select("cik", "filed", "period_end", "form", "metric", "value").repartition("cik", "period_end")
    wide = (
        by_period.groupBy("cik", F.col("filed").alias("filing_date"), "period_end", "form")
        .agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics])
    )
    ok = (
        requests.where(F.col("status") == 200)
        .select("ticker", F.col("cik").alias("cik_text"), F.col("cik").try_cast("bigint").alias("cik"))
        .distinct()
    )
    return wide.join(ok, "cik").select(
        "ticker",
        pad_id("cik_text").alias("cik"),
        "filing_date",
        "period_end",
        "form",
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )


def missing_fundamentals(requests: DataFrame, panel: DataFrame, reason: str = NO_FUNDAMENTALS) -> DataFrame:
    """Requested ``(ticker, cik)`` pairs without any panel row."""
    have = panel.select("ticker", "cik").distinct()
    asked = requests.select("ticker", "cik").distinct()
    return asked.join(have, ["ticker", "cik"], "left_anti").select("ticker", "cik", F.lit(reason).alias("reason"))


def restatements(filings: DataFrame) -> DataFrame:
    """Figures a later filing changed: first versus last filing of the same period.

    Groups are ``(cik, tag, unit, period_start, period_end)`` with NULL starts
    grouped together, ordered by ``(filed, list_pos)``.
    """
    keys = ["cik", "tag", "unit", "period_start", "period_end"]
    g = filings.groupBy(*keys).agg(
        F.min(F.struct("filed", "list_pos", "value")).alias("first"),
        F.max(F.struct("filed", "list_pos", "value")).alias("last"),
        F.count_distinct("filed").alias("n_filings"),
    )
    changed = (
        F.col("first.value").isNotNull() & F.col("last.value").isNotNull() & (F.col("first.value") != F.col("last.value"))
    )
    return g.where(changed).select(
        *keys,
        F.col("first.filed").alias("first_filed"),
        F.col("first.value").alias("first_value"),
        F.col("last.filed").alias("last_filed"),
        F.col("last.value").alias("last_value"),
        F.col("n_filings").cast("bigint"),
    )


def filing_lag(filings: DataFrame) -> DataFrame:
    """Days from period end to first filing, summarised per ``(cik, form)``.

    A report is one ``(cik, form, period_end)``; a company files a few reports
    a year, so the exact median per group is cheap.
    """
    reports = filings.groupBy("cik", "form", "period_end").agg(F.min("filed").alias("first_filed"))
    lags = reports.select("cik", "form", F.datediff("first_filed", "period_end").alias("lag"))
    return lags.groupBy("cik", "form").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.median("lag").cast("double").alias("median_lag"),
    )


def approx_distinct_filers(filings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct filers per calendar year of filing, estimated with HyperLogLog++."""
    return filings.groupBy(F.year("filed").cast("int").alias("year")).agg(
        F.approx_count_distinct("cik", rsd).cast("bigint").alias("n_filers"),
        F.count(F.lit(1)).alias("n_facts"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the queries above return.

PREFERRED_UNITS_SQL = """
SELECT cik, tag,
       CASE min(CASE unit WHEN 'USD' THEN 0 WHEN 'shares' THEN 1 WHEN 'USD/shares' THEN 2 END)
            WHEN 0 THEN 'USD' WHEN 1 THEN 'shares' ELSE 'USD/shares' END AS unit
FROM xbrl_facts
WHERE taxonomy = 'us-gaap' AND unit IN ('USD', 'shares', 'USD/shares')
GROUP BY cik, tag
"""

FILTERED_FILINGS_SQL = f"""
WITH pu AS ({PREFERRED_UNITS_SQL})
SELECT f.cik, f.tag, f.unit, f.list_pos, f.period_start, f.period_end, f.value, f.form, f.filed
FROM xbrl_facts f JOIN pu ON f.cik = pu.cik AND f.tag = pu.tag AND f.unit = pu.unit
WHERE f.taxonomy = 'us-gaap' AND f.form IN ('10-Q', '10-K') AND f.filed IS NOT NULL AND f.period_end IS NOT NULL
"""

LATEST_FILINGS_SQL = f"""
WITH ff AS ({FILTERED_FILINGS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY cik, tag, period_end, form
                               ORDER BY filed DESC, list_pos DESC, value DESC NULLS LAST) AS rn
  FROM ff)
SELECT cik, tag, period_end, form, filed, value, unit, list_pos FROM r WHERE rn = 1
"""

ALIAS_RESOLUTION_SQL = f"""
WITH lf AS ({LATEST_FILINGS_SQL}),
c AS (SELECT DISTINCT lf.cik, m.metric, m.tag, m.priority FROM lf JOIN metric_tags m ON lf.tag = m.tag),
r AS (SELECT *, row_number() OVER (PARTITION BY cik, metric ORDER BY priority, tag) AS rn FROM c)
SELECT cik, metric, tag, CAST(priority AS INTEGER) AS priority FROM r WHERE rn = 1
"""

_PIVOT = ",\n       ".join(f"max(value) FILTER (WHERE metric = '{m}') AS {m}" for m in METRICS)

FUNDAMENTALS_PANEL_SQL = f"""
WITH lf AS ({LATEST_FILINGS_SQL}),
ar AS ({ALIAS_RESOLUTION_SQL}),
facts AS (SELECT lf.cik, ar.metric, lf.filed, lf.period_end, lf.form, lf.value
          FROM lf JOIN ar ON lf.cik = ar.cik AND lf.tag = ar.tag),
wide AS (SELECT cik, filed AS filing_date, period_end, form,
       {_PIVOT}
       FROM facts GROUP BY cik, filed, period_end, form),
req AS (SELECT DISTINCT ticker, cik AS cik_text, TRY_CAST(cik AS BIGINT) AS cik_num
        FROM facts_requests WHERE status = 200)
SELECT req.ticker, lpad(req.cik_text, CAST(greatest(length(req.cik_text), 10) AS INTEGER), '0') AS cik,
       wide.filing_date, wide.period_end, wide.form, {", ".join("wide." + m for m in METRICS)}
FROM wide JOIN req ON wide.cik = req.cik_num
"""

MISSING_FUNDAMENTALS_SQL = f"""
WITH p AS ({FUNDAMENTALS_PANEL_SQL})
SELECT DISTINCT r.ticker, r.cik, 'no fundamentals' AS reason
FROM facts_requests r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.ticker = r.ticker AND p.cik = r.cik)
"""

RESTATEMENTS_SQL = f"""
WITH ff AS ({FILTERED_FILINGS_SQL}),
g AS (
  SELECT cik, tag, unit, period_start, period_end,
         min({{'f': filed, 'p': list_pos}}) AS first_key, max({{'f': filed, 'p': list_pos}}) AS last_key,
         count(DISTINCT filed) AS n_filings
  FROM ff GROUP BY cik, tag, unit, period_start, period_end),
firsts AS (
  SELECT g.*, a.value AS first_value, b.value AS last_value
  FROM g
  JOIN ff a ON a.cik = g.cik AND a.tag = g.tag AND a.unit = g.unit
           AND a.period_start IS NOT DISTINCT FROM g.period_start AND a.period_end = g.period_end
           AND a.filed = g.first_key.f AND a.list_pos = g.first_key.p
  JOIN ff b ON b.cik = g.cik AND b.tag = g.tag AND b.unit = g.unit
           AND b.period_start IS NOT DISTINCT FROM g.period_start AND b.period_end = g.period_end
           AND b.filed = g.last_key.f AND b.list_pos = g.last_key.p)
SELECT DISTINCT cik, tag, unit, period_start, period_end, first_key.f AS first_filed, first_value,
       last_key.f AS last_filed, last_value, CAST(n_filings AS BIGINT) AS n_filings
FROM firsts
WHERE first_value IS NOT NULL AND last_value IS NOT NULL AND first_value <> last_value
"""

FILING_LAG_SQL = f"""
WITH ff AS ({FILTERED_FILINGS_SQL}),
rep AS (SELECT cik, form, period_end, min(filed) AS first_filed FROM ff GROUP BY cik, form, period_end),
lags AS (SELECT cik, form, CAST(first_filed - period_end AS INTEGER) AS lag FROM rep)
SELECT cik, form, CAST(count(*) AS BIGINT) AS n_reports, CAST(min(lag) AS INTEGER) AS min_lag,
       CAST(max(lag) AS INTEGER) AS max_lag, CAST(quantile_cont(CAST(lag AS DOUBLE), 0.5) AS DOUBLE) AS median_lag
FROM lags GROUP BY cik, form
"""
