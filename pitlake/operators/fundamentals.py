"""Trailing-twelve-month fundamentals, one row per ticker and filing date.

Three steps, in this order:

1. :func:`period_collapse`: one row per ``(ticker, period_end)``; each metric
   is its last non-NULL value in filing order, so a row can mix filings.
2. :func:`ttm_fundamentals` sums flow metrics over the current and three
   previous periods, collapses to one row per filing date and forward-fills
   gaps in filing order.

A ticker has a few dozen periods and filings over the span, so the window
partitions here are small; the collapses are partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.operators.filings import FUNDAMENTALS_PANEL_SQL
from pitlake.schemas import METRICS


def ttm_metric_names(catalogue: DataFrame) -> list[str]:
    """Flow metrics of the catalogue (its ``ttm`` flag): a few names read from a tiny table."""
    rows = catalogue.where(F.col("ttm")).select("metric").distinct().collect()
    return sorted(r["metric"] for r in rows)


def _last_non_null(c: str, order: F.Column) -> F.Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)


def period_collapse(panel: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per ``(ticker, period_end)``, each metric from the last filing that has it.

    Filing order is ``(filing_date, form, cik)``; ``filing_date``, ``form`` and
    ``cik`` come from the last row in that order.
    """
    order = F.struct("filing_date", "form", "cik")
    rows = panel.where(F.col("ticker").isNotNull())
    agg = rows.groupBy("ticker", "period_end").agg(
        F.max(order).alias("last"), *[_last_non_null(m, order) for m in metrics]
    )
    return agg.select(
        "ticker", "period_end",
        F.col("last.filing_date").alias("filing_date"), F.col("last.form").alias("form"), F.col("last.cik").alias("cik"),
        *metrics,
    )


def ttm_fundamentals(periods: DataFrame, ttm_metrics, metrics=METRICS, n_periods: int = 4) -> DataFrame:
    """TTM sums, one row per ``(ticker, filing_date)``, forward-filled in filing order.

    A flow metric becomes the sum of its non-NULL values over the current and
    ``n_periods - 1`` previous period rows (NULL only if all are NULL).  Rows
    of one filing date then collapse with each column's value from the latest
    period that has it; ``period_end`` and ``form`` are the latest period's.
    Finally each metric still NULL takes the last earlier non-NULL value.
    """
    flows = set(ttm_metrics)
    w = Window.partitionBy("ticker").orderBy("period_end").rowsBetween(1 - n_periods, 0)
    summed = periods.select(
        "ticker", "period_end", "filing_date", "form", "cik",
        *[(F.sum(m).over(w) if m in flows else F.col(m)).alias(m) for m in metrics],
    )
    by_filing = summed.groupBy("ticker", "filing_date").agg(
        F.max(F.struct("period_end", "form")).alias("last"),
        _last_non_null("cik", F.col("period_end")),
        *[_last_non_null(m, F.col("period_end")) for m in metrics],
    )
    fill = Window.partitionBy("ticker").orderBy("filing_date").rowsBetween(Window.unboundedPreceding, 0)
    return by_filing.select(
        "ticker", "filing_date",
        F.col("last.period_end").alias("period_end"), F.col("last.form").alias("form"), "cik",
        *[F.last(m, ignorenulls=True).over(fill).alias(m) for m in metrics],
    )


# Reference SQL (DuckDB, raw tables as views) stating what the queries above return.

_ORDER = "{'fd': filing_date, 'fm': form, 'ck': cik}"

PERIOD_COLLAPSE_SQL = f"""
WITH p AS ({FUNDAMENTALS_PANEL_SQL})
SELECT ticker, period_end, max({_ORDER}).fd AS filing_date, max({_ORDER}).fm AS form, max({_ORDER}).ck AS cik,
       {", ".join(f"arg_max({m}, {_ORDER}) FILTER (WHERE {m} IS NOT NULL) AS {m}" for m in METRICS)}
FROM p WHERE ticker IS NOT NULL
GROUP BY ticker, period_end
"""


def _trailing_sum_sql(m: str) -> str:
    """Sum of the non-NULL values over the current and three previous periods, oldest first."""
    lags = [f"lag({m}, {k}) OVER w" for k in (3, 2, 1)] + [m]
    total = f"coalesce({lags[0]}, 0.0)"
    for x in lags[1:]:
        total = f"({total} + coalesce({x}, 0.0))"
    present = " OR ".join(f"{x} IS NOT NULL" for x in lags)
    return (
        f"CASE WHEN (SELECT coalesce(bool_or(ttm), false) FROM metric_tags WHERE metric = '{m}') "
        f"THEN CASE WHEN {present} THEN {total} END ELSE {m} END AS {m}"
    )


TTM_FUNDAMENTALS_SQL = f"""
WITH pc AS ({PERIOD_COLLAPSE_SQL}),
summed AS (
  SELECT ticker, period_end, filing_date, form, cik, {", ".join(_trailing_sum_sql(m) for m in METRICS)}
  FROM pc WINDOW w AS (PARTITION BY ticker ORDER BY period_end)),
by_filing AS (
  SELECT ticker, filing_date, max({{'pe': period_end, 'fm': form}}) AS last,
         arg_max(cik, period_end) FILTER (WHERE cik IS NOT NULL) AS cik,
         {", ".join(f"arg_max({m}, period_end) FILTER (WHERE {m} IS NOT NULL) AS {m}" for m in METRICS)}
  FROM summed GROUP BY ticker, filing_date)
SELECT ticker, filing_date, last.pe AS period_end, last.fm AS form, cik,
       {", ".join(f"last_value({m} IGNORE NULLS) OVER f AS {m}" for m in METRICS)}
FROM by_filing
WINDOW f AS (PARTITION BY ticker ORDER BY filing_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
