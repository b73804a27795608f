"""Trailing-twelve-month figures as they were known on each filing day.

Every filing can add periods and restate earlier ones. Filings are therefore replayed per company and
metric in the order in which they were filed, and each filing day gets the figure that its readers could
compute. Later filings change no earlier row, so a backtest on these figures doesn't look ahead.
"""

from __future__ import annotations

import sys
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.operators.asof import asof_join
from pitlake.schemas import PERIODIC_FORMS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Days from start to end of a quarter and of a year, and from a quarter to the same one a year later.
QUARTER_DAYS, YEAR_DAYS, SAME_QUARTER_DAYS = (80, 100), (350, 380), (355, 375)
PER_SHARE_METRICS = ["eps_basic", "eps_diluted"]


def flow_facts(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Quarterly and yearly values of flow metrics, the best of each filing day and period.

    Aliases go by priority, then the last and greatest value in the filing's list counts. The aggregate combines a
    company's repeated facts inside each task, so what remains is one row per period and filing day.
    """
    flows = catalogue.where("ttm").select("tag", "metric", "priority")
    unit = F.when(F.col("metric").isin(PER_SHARE_METRICS), "USD/shares").otherwise("USD")
    days = F.datediff("period_end", "period_start")
    usable = facts.where((F.col("taxonomy") == "us-gaap") & F.col("form").isin(PERIODIC_FORMS) & F.col("value").isNotNull() & F.col("filed").isNotNull())
    usable = usable.join(flows, "tag").where(F.col("unit") == unit)
    timed = usable.withColumn("is_year", F.when(days.between(*YEAR_DAYS), True).when(days.between(*QUARTER_DAYS), False)).where("is_year is not null")
    best = F.max(F.struct((-F.col("priority")).alias("rank"), "list_pos", "value")).alias("best")
    return timed.groupBy("cik", "metric", "is_year", "period_end", "filed").agg(best).select("cik", "metric", "is_year", "period_end", "filed", "best.rank", "best.value")


def trailing_year(years: dict[int, float], quarters: dict[int, float]) -> tuple[int, float | None]:
    """The latest period end and the twelve months up to it, from values by period end (in days).

    After the last full year each new quarter replaces the same quarter of the year before.
    """
    end, last_year = max([*years, *quarters]), max(years, default=None)
    if last_year is None or end == last_year:
        return end, years.get(end)
    later = [q for q in quarters if q > last_year]
    if not QUARTER_DAYS[0] * len(later) <= end - last_year <= QUARTER_DAYS[1] * len(later):
        return end, None
    total = years[last_year]
    for quarter in later:
        before = next((quarter - d for d in range(SAME_QUARTER_DAYS[0], SAME_QUARTER_DAYS[1] + 1) if quarter - d in quarters), None)
        if before is None:
            return end, None
        total += quarters[quarter] - quarters[before]
    return end, total


def replayed(filings: pa.Table) -> pa.Table:
    """One company's metric on each filing day."""
    known, values, out = {}, {True: {}, False: {}}, []
    rows = sorted(zip(*(filings[c].to_pylist() for c in ("filed", "is_year", "period_end", "rank", "value"))))
    for day, filed in groupby(rows, itemgetter(0)):
        for _, is_year, end, rank, value in filed:
            # A later filing replaces an earlier one, unless that used a preferred alias. An alias without a priority never counts.
            if rank is not None and rank >= known.get((is_year, end), rank):
                known[is_year, end], values[is_year][end] = rank, value
        out.append((day, *trailing_year(values[True], values[False])))
    days, ends, ttm = zip(*out)
    series = filings.select(["cik", "metric"]).slice(0, len(out))  # the same in all rows, of which there are as many as days or more
    return pa.table({
        "known_on": pa.array(days, pa.int32()), "period_end": pa.array(ends, pa.int32()), "ttm": pa.array(ttm, pa.float64(), from_pandas=True),
        "cik": series["cik"], "metric": series["metric"],
    })


def known_ttm(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(cik, metric, known_on, period_end, ttm)``: the figure known after each filing day with facts of the metric.

    ``ttm`` is null where a needed quarter is missing. A company has few filing days and periods, so a
    group is small however many facts repeat them.
    """
    day = lambda c: F.unix_date(c).alias(c)
    rows = flow_facts(facts, catalogue).select("cik", "metric", "is_year", day("period_end"), day("filed"), "rank", "value")
    found = rows.groupBy("cik", "metric").applyInArrow(replayed, "known_on int, period_end int, ttm double, cik long, metric string")
    return found.select("cik", "metric", F.date_from_unix_date("known_on").alias("known_on"), F.date_from_unix_date("period_end").alias("period_end"), "ttm")


def ttm_accuracy(ttm: DataFrame, known: DataFrame, metrics: list[str]) -> DataFrame:
    """The feature table's trailing-twelve-month figures beside those known on their filing day.

    ``ttm`` has a row per ticker and filing date with a column per metric, ``known`` is the result of :func:`known_ttm`. A figure is compared with the
    company's latest known one of that day or before; if that is null, or the table's is, there is no row.
    Returns ``ticker``, ``filing_date``, ``metric``, ``table_value``, ``known_value`` and ``ratio`` (null where the known figure is 0).
    """
    figures = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("table_value")) for m in metrics])).alias("f")
    series = F.struct(F.col("cik").cast("long").alias("cik"), "metric").alias("series")
    table = ttm.select("ticker", "filing_date", "cik", figures).select("ticker", "filing_date", "cik", "f.*").where("table_value is not null")
    table = table.select(series, "ticker", "filing_date", "table_value")
    found = asof_join(table, known.select(series, "known_on", F.col("ttm").alias("known_value")), "series", "filing_date", "known_on", ["known_value"])
    ratio = F.try_divide("table_value", "known_value").alias("ratio")
    return found.where("known_value is not null").select("ticker", "filing_date", "series.metric", "table_value", "known_value", ratio)


# Reference SQL (DuckDB, raw tables as views): each filing day looks back at all facts filed by then.
KNOWN_TTM_SQL = """
WITH f AS (
  SELECT x.cik, m.metric, m.priority, x.filed, x.list_pos, x.value, x.period_end AS e,
         CASE WHEN x.period_end - x.period_start BETWEEN 80 AND 100 THEN 'Q'
              WHEN x.period_end - x.period_start BETWEEN 350 AND 380 THEN 'Y' END AS len
  FROM xbrl_facts x JOIN metric_tags m ON x.tag = m.tag AND m.ttm
  WHERE x.taxonomy = 'us-gaap' AND x.form IN ('10-Q', '10-K') AND x.value IS NOT NULL AND x.filed IS NOT NULL
    AND x.unit = CASE WHEN m.metric IN ('eps_basic', 'eps_diluted') THEN 'USD/shares' ELSE 'USD' END),
u AS (SELECT * FROM f WHERE len IS NOT NULL),
k AS (SELECT DISTINCT cik, metric, filed AS known_on FROM u),
s AS (
  SELECT k.cik, k.metric, k.known_on, u.len, u.e, u.value,
         row_number() OVER (PARTITION BY k.cik, k.metric, k.known_on, u.len, u.e
                            ORDER BY u.priority, u.filed DESC, u.list_pos DESC, u.value DESC) AS rn
  FROM k JOIN u ON u.cik = k.cik AND u.metric = k.metric AND u.filed <= k.known_on),
b AS (SELECT * FROM s WHERE rn = 1),
l AS (SELECT cik, metric, known_on, max(e) AS e, max(e) FILTER (WHERE len = 'Y') AS y FROM b GROUP BY ALL),
q AS (
  SELECT l.cik, l.metric, l.known_on, a.e, a.value - max_by(p.value, p.e) AS change
  FROM l JOIN b a ON a.cik = l.cik AND a.metric = l.metric AND a.known_on = l.known_on AND a.len = 'Q' AND a.e > l.y
  LEFT JOIN b p ON p.cik = l.cik AND p.metric = l.metric AND p.known_on = l.known_on AND p.len = 'Q' AND a.e - p.e BETWEEN 355 AND 375
  GROUP BY l.cik, l.metric, l.known_on, a.e, a.value),
n AS (SELECT cik, metric, known_on, count(*) AS n, count(change) AS whole, sum(change) AS change FROM q GROUP BY ALL)
SELECT l.cik, l.metric, l.known_on, l.e AS period_end,
       CASE WHEN l.e = l.y THEN b.value WHEN n.whole = n.n AND l.e - l.y BETWEEN 80 * n.n AND 100 * n.n THEN b.value + n.change END AS ttm
FROM l LEFT JOIN b ON b.cik = l.cik AND b.metric = l.metric AND b.known_on = l.known_on AND b.len = 'Y' AND b.e = l.y
LEFT JOIN n ON n.cik = l.cik AND n.metric = l.metric AND n.known_on = l.known_on
"""
