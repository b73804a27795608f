"""Corporate events: why companies left the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import classify_reason

EVENT_COLUMNS = ["date", "removed_ticker", "removed_company_name", "added_ticker", "change_reason", "event_type"]


def reason_labels(changes: DataFrame) -> DataFrame:
    """Each distinct change reason (NULL included) with its event type."""
    return changes.select("change_reason").distinct().select(
        "change_reason", classify_reason("change_reason").alias("event_type")
    )


def corporate_events(changes: DataFrame) -> DataFrame:
    """Ledger of index exits: changes with a removed ticker, a reason and a date, labelled."""
    kept = changes.where(
        F.col("removed_ticker").isNotNull() & F.col("change_reason").isNotNull() & F.col("date").isNotNull()
    )
    return kept.select(
        "date",
        "removed_ticker",
        "removed_company_name",
        "added_ticker",
        "change_reason",
        classify_reason("change_reason").alias("event_type"),
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Exits per event type."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))


def yearly_turnover(events: DataFrame) -> DataFrame:
    """Exits per calendar year and event type."""
    return events.groupBy(F.year("date").cast("int").alias("year"), "event_type").agg(F.count(F.lit(1)).alias("n"))
