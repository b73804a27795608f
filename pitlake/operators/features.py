"""The point-in-time daily feature table.

Prices with indicators, the latest TTM filing known on each day (as-of join
on filing date), valuation ratios and company metadata.  The metadata side is
one row per current member; adaptive execution broadcasts it when its
measured size is under the broadcast threshold and falls back to a shuffle
join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.ratios import market_cap, pb_ratio, pe_ratio
from pitlake.operators.asof import asof_join
from pitlake.operators.membership import on_member_days
from pitlake.schemas import ASOF_COLUMNS, FEATURE_COLUMNS, FILING_KEY_COLUMNS, METRICS, PRICE_FEATURE_COLUMNS


def asof_filings(price_feats: DataFrame, ttm: DataFrame) -> DataFrame:
    """Each price row with the ticker's latest TTM row filed on or before that day."""
    right_cols = FILING_KEY_COLUMNS + list(METRICS)
    joined = asof_join(
        price_feats.select(*PRICE_FEATURE_COLUMNS),
        ttm.select("ticker", *right_cols),
        by="ticker",
        left_on="date",
        right_on="filing_date",
        right_columns=right_cols,
    )
    return joined.select(*ASOF_COLUMNS)


def with_valuation(asof: DataFrame) -> DataFrame:
    """Adds ``market_cap``, ``pe_ratio`` and ``pb_ratio``."""
    return asof.withColumn("market_cap", market_cap()).withColumn("pe_ratio", pe_ratio()).withColumn(
        "pb_ratio", pb_ratio()
    )


def valuation_ratios(asof: DataFrame) -> DataFrame:
    return with_valuation(asof).select("ticker", "date", "market_cap", "pe_ratio", "pb_ratio")


def company_metadata(constituents: DataFrame) -> DataFrame:
    """Name, sector and sub-industry per ticker from its first member-page row."""
    first = F.min_by(F.struct("company_name", "gics_sector", "gics_sub_industry"), F.struct("page_id", "row_no"))
    return (
        constituents.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(first.alias("m"))
        .select("ticker", "m.company_name", "m.gics_sector", "m.gics_sub_industry")
    )


def daily_features(asof: DataFrame, metadata: DataFrame) -> DataFrame:
    """As-of rows with ratios and metadata; former members get NULL metadata."""
    return with_valuation(asof).join(metadata, "ticker", "left").select(*FEATURE_COLUMNS)


def member_features(features: DataFrame, membership: DataFrame) -> DataFrame:
    """Feature rows on days the ticker was an index member."""
    return on_member_days(features, membership)
