"""Company ids for every current and former index member.

Ids are always ten-digit text.  Current members keep the id printed on the
member page; former members take the public registry's id, and a hand-kept
fallback list fills ids that are still missing.  Matching is on ticker text
alone, so a ticker reused by another registrant takes that registrant's id
(the fallback never overrides a registry match).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import from_vendor_symbol, pad_id, to_vendor_symbol


def registry_entries(registry: DataFrame) -> DataFrame:
    """Registry rows as ``(entry_key, ticker, cik, company_name)`` with a padded id."""
    return registry.select(
        "entry_key",
        "ticker",
        pad_id("cik_str").alias("cik"),
        F.col("title").alias("company_name"),
    )


def fallback_ids(fallback: DataFrame) -> DataFrame:
    """The hand-kept list as ``(ticker, cik)``; name, status and sources are not used."""
    return fallback.select("ticker", "cik")


def current_members(constituents: DataFrame) -> DataFrame:
    """One row per distinct member ticker: the first page row by ``(page_id, row_no)``."""
    first = F.min_by(
        F.struct("company_name", "gics_sector", "gics_sub_industry", "cik", "date_added"),
        F.struct("page_id", "row_no"),
    )
    return constituents.groupBy("ticker").agg(first.alias("m")).select("ticker", "m.*")


def former_members(changes: DataFrame, constituents: DataFrame) -> DataFrame:
    """Removed tickers that are not current members, named by their earliest removal."""
    removed = changes.where(F.col("removed_ticker").isNotNull())
    earliest = removed.groupBy(F.col("removed_ticker").alias("ticker")).agg(
        F.min_by("removed_company_name", F.struct("date", "page_id", "row_no")).alias("company_name")
    )
    current = constituents.where(F.col("ticker").isNotNull()).select("ticker")
    return earliest.join(current, "ticker", "left_anti")


def id_crosswalk(
    constituents: DataFrame,
    changes: DataFrame,
    registry: DataFrame,
    fallback: DataFrame,
) -> DataFrame:
    """Ticker to ten-digit id and name for current and former members.

    ``source`` names where the id came from: ``page``, ``registry``,
    ``fallback`` or ``none``.  Several registry rows for one ticker resolve to
    the smallest id.
    """
    cur = current_members(constituents).select(
        "ticker",
        F.when(F.col("cik").isNotNull(), pad_id("cik")).alias("cik"),
        "company_name",
        F.when(F.col("cik").isNotNull(), F.lit("page")).alias("source"),
    )
    reg = (
        registry.groupBy("ticker")
        .agg(F.min(F.struct("cik_str", "title")).alias("r"))
        .select("ticker", pad_id("r.cik_str").alias("reg_cik"), F.col("r.title").alias("reg_name"))
    )
    former = (
        former_members(changes, constituents)
        .join(reg, "ticker", "left")
        .select(
            "ticker",
            F.col("reg_cik").alias("cik"),
            F.when(F.col("reg_cik").isNotNull(), F.col("reg_name")).otherwise(F.col("company_name")).alias("company_name"),
            F.when(F.col("reg_cik").isNotNull(), F.lit("registry")).alias("source"),
        )
    )
    fb = fallback.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min("cik").alias("fb_cik"))
    both = cur.unionByName(former).join(fb, "ticker", "left")
    filled = F.col("cik").isNull() & F.col("fb_cik").isNotNull()
    return both.select(
        "ticker",
        F.coalesce("cik", "fb_cik").alias("cik"),
        "company_name",
        F.when(F.col("source").isNotNull(), F.col("source"))
        .when(filled, F.lit("fallback"))
        .otherwise(F.lit("none"))
        .alias("source"),
    )


def unresolved_ids(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows still lacking a ticker, an id or a name."""
    return crosswalk.where(
        F.col("ticker").isNull() | F.col("cik").isNull() | F.col("company_name").isNull()
    ).select("ticker", "cik", "company_name")


def symbol_translation(crosswalk: DataFrame) -> DataFrame:
    """Vendor spelling of each ticker and what translating it back gives."""
    vendor = to_vendor_symbol("ticker")
    back = from_vendor_symbol(vendor)
    return crosswalk.select(
        "ticker",
        vendor.alias("vendor_ticker"),
        back.alias("round_trip"),
        (~F.col("ticker").eqNullSafe(back)).alias("changed"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the queries above return.

REGISTRY_ENTRIES_SQL = """
SELECT entry_key, ticker,
       lpad(CAST(cik_str AS VARCHAR), CAST(greatest(length(CAST(cik_str AS VARCHAR)), 10) AS INTEGER), '0') AS cik,
       title AS company_name
FROM id_registry
"""

FALLBACK_IDS_SQL = "SELECT ticker, cik FROM id_fallback"
