"""Data-quality checks on the feature table and the failure log of all stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Feature columns whose share of NULLs is reported, by category.
MISSING_GROUPS = [
    ("Market & Price", ["open", "close", "volume", "market_cap"]),
    (
        "Fundamentals (TTM)",
        [
            "revenue",
            "cost_of_revenue",
            "gross_profit",
            "operating_income",
            "net_income",
            "total_assets",
            "stockholders_equity",
            "operating_cash_flow",
        ],
    ),
    ("Valuation Multiples", ["pe_ratio", "pb_ratio"]),
    ("Technical Indicators", ["sma_50", "sma_200", "volatility_30d", "rsi_14"]),
]

UNRESOLVED_ID = "unresolved id"


def lookahead_rows(valid: DataFrame) -> DataFrame:
    """Rows dated before the filing they carry; empty when the as-of join is sound."""
    return valid.where(F.col("date") < F.col("filing_date")).select("ticker", "date", "filing_date")


def stale_fundamentals(features: DataFrame, max_age_days: int = 120) -> DataFrame:
    """Feature rows whose as-of filing is more than ``max_age_days`` days old.

    A company filing every quarter is never more than about 90 days behind,
    so older figures point at a missed or unfetched report.  Rows without any
    filing are left out; :func:`missing_report` counts those.
    """
    age = F.datediff(F.col("date"), F.col("filing_date"))
    return features.where(F.col("filing_date").isNotNull() & (age > max_age_days)).select(
        "ticker", "date", "filing_date", "period_end", age.alias("age_days")
    )


def range_violations(valid: DataFrame) -> DataFrame:
    """Counts of RSI outside [0, 100] and of negative volatility; NULLs pass."""
    counts = valid.agg(
        F.count_if((F.col("rsi_14") < 0) | (F.col("rsi_14") > 100)).alias("rsi"),
        F.count_if(F.col("volatility_30d") < 0).alias("vol"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("rsi_14 outside [0, 100]").alias("rule"), F.col("rsi").cast("bigint").alias("n")),
                F.struct(F.lit("volatility_30d negative").alias("rule"), F.col("vol").cast("bigint").alias("n")),
            )
        )
    )


def price_spikes(valid: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Valid rows whose adjusted close moved more than ``threshold`` from the previous valid row."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("adj_close").over(w)
    ret = F.try_divide(F.col("adj_close"), F.when(prev != 0, prev)) - 1
    return (
        valid.select("ticker", "date", "adj_close", ret.alias("ret"))
        .where(F.abs(F.col("ret")) > threshold)
    )


def missing_report(features: DataFrame, groups=MISSING_GROUPS) -> DataFrame:
    """Percentage of NULLs per reported column; columns absent from the table are skipped."""
    present = set(features.columns)
    entries = [(cat, c) for cat, cols in groups for c in cols if c in present]
    aggs = [F.avg(F.col(c).isNull().cast("double")).alias(f"m{i}") for i, (_, c) in enumerate(entries)]
    one = features.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(cat).alias("category"),
                        F.lit(c).alias("column"),
                        (F.lit(100.0) * F.col(f"m{i}")).alias("pct_missing"),
                    )
                    for i, (cat, c) in enumerate(entries)
                ]
            )
        )
    )


def failure_log(
    missing_prices: DataFrame,
    backfill_failures: DataFrame,
    missing_fundamentals: DataFrame,
    unresolved: DataFrame,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Every unresolved ticker of every stage, one row per ``(ticker, reason)``.

    ``previous`` is an earlier log; appending a rerun's entries to it never
    repeats one.
    """
    parts = [
        missing_prices.select("ticker", "reason", "cik", F.lit("prices").alias("stage")),
        backfill_failures.select("ticker", "reason", "cik", F.lit("backfill").alias("stage")),
        missing_fundamentals.select("ticker", "reason", "cik", F.lit("fundamentals").alias("stage")),
        unresolved.select("ticker", F.lit(UNRESOLVED_ID).alias("reason"), "cik", F.lit("ids").alias("stage")),
    ]
    if previous is not None:
        parts.append(previous.select("ticker", "reason", "cik", "stage"))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return (
        allrows.groupBy("ticker", "reason")
        .agg(F.min(F.struct("stage", "cik")).alias("s"))
        .select("ticker", "reason", F.col("s.cik").alias("cik"), F.col("s.stage").alias("stage"))
    )
