"""Daily index membership rebuilt from today's members and the change log.

Going back in time, each change is undone: its added ticker leaves and its
removed ticker comes back.  Tickers are independent in that replay, so no
loop over days is needed.  For every ticker the last operation on a change
date (in log order) fixes its state on the day before; that state holds back
to the previous change date of the same ticker.  The result is a small table
of membership intervals, which is exploded to days only at the end.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.schemas import SPAN_END, SPAN_START


def _events(changes: DataFrame, start, end) -> DataFrame:
    inside = changes.where(F.col("date").between(F.lit(start), F.lit(end)))
    added = inside.where(F.col("added_ticker").isNotNull()).select(
        F.col("added_ticker").alias("ticker"), "date", "page_id", "row_no",
        F.lit(0).alias("step"), F.lit(False).alias("was_member"),
    )
    removed = inside.where(F.col("removed_ticker").isNotNull()).select(
        F.col("removed_ticker").alias("ticker"), "date", "page_id", "row_no",
        F.lit(1).alias("step"), F.lit(True).alias("was_member"),
    )
    return added.unionByName(removed)


def membership_spans(
    current_tickers: DataFrame,
    changes: DataFrame,
    start: _dt.date = SPAN_START,
    end: _dt.date = SPAN_END,
) -> DataFrame:
    """Intervals ``(ticker, valid_from, valid_to)`` of membership, inclusive, within [start, end].

    Intervals of one ticker never overlap but may touch; see
    :func:`membership_intervals` for maximal runs.
    """
    state = (
        _events(changes, start, end)
        .groupBy("ticker", "date")
        .agg(F.max_by("was_member", F.struct("page_id", "row_no", "step")).alias("was_member"))
    )
    today = (
        current_tickers.where(F.col("ticker").isNotNull())
        .select("ticker")
        .distinct()
        .select("ticker", F.lit(end + _dt.timedelta(days=1)).alias("date"), F.lit(True).alias("was_member"))
    )
    w = Window.partitionBy("ticker").orderBy("date")
    marks = state.unionByName(today).withColumn("prev", F.lag("date").over(w))
    return marks.where(F.col("was_member")).select(
        "ticker",
        F.coalesce("prev", F.lit(start)).alias("valid_from"),
        F.date_sub("date", 1).alias("valid_to"),
    ).where(F.col("valid_from") <= F.col("valid_to"))


def membership_intervals(spans: DataFrame) -> DataFrame:
    """One row per ticker and maximal run of consecutive member days."""
    w = Window.partitionBy("ticker").orderBy("valid_from")
    prev_to = F.lag("valid_to").over(w)
    starts = spans.withColumn(
        "new_run", F.when(prev_to.isNull() | (F.col("valid_from") > F.date_add(prev_to, 1)), 1).otherwise(0)
    ).withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        starts.groupBy("ticker", "run")
        .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
        .select(
            "ticker",
            "valid_from",
            "valid_to",
            (F.datediff("valid_to", "valid_from") + 1).cast("int").alias("n_days"),
        )
    )


def daily_membership(spans: DataFrame, crosswalk: DataFrame, partitions: int | None = None) -> DataFrame:
    """Members on every calendar day: ``(date, ticker, cik)``.

    Ids are attached per interval, before the expansion to days, and the
    intervals are spread over ``partitions`` tasks first so that the
    expansion does not land in one task.
    """
    ids = crosswalk.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min("cik").alias("cik"))
    tagged = spans.join(ids, "ticker", "left")
    if partitions:
        tagged = tagged.repartition(partitions, "ticker", "valid_from")
    return tagged.select(
        F.explode(F.sequence("valid_from", "valid_to")).alias("date"), "ticker", "cik"
    )


def membership_on(spans: DataFrame, crosswalk: DataFrame, day: _dt.date) -> DataFrame:
    """Members on one day, ``(date, ticker, cik)``, read straight from the intervals.

    The same rows as :func:`daily_membership` filtered to ``day``, without
    expanding every interval to days first: a filter on the interval bounds,
    then the id per ticker.
    """
    ids = crosswalk.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min("cik").alias("cik"))
    on_day = spans.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") >= F.lit(day)))
    return on_day.join(ids, "ticker", "left").select(F.lit(day).alias("date"), "ticker", "cik")


def on_member_days(rows: DataFrame, membership: DataFrame) -> DataFrame:
    """The ``rows`` whose ``(date, ticker)`` is in the daily ``membership``.

    Spark takes the membership for as small as the intervals it was expanded from, and would send every member day
    to each machine. So days are joined to unbroken stays first, a few per ticker, and rows meet these by ticker.
    Rows that are already dealt by ticker, as after the price indicators, stay where they are.
    """
    days = membership.select("ticker", F.col("date").alias("valid_from"), F.col("date").alias("valid_to"))
    stays = membership_intervals(days).select(F.col("ticker").alias("_member"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    is_member = (F.col("ticker") == F.col("_member")) & F.col("date").between(F.col("_from"), F.col("_to"))
    return rows.join(stays.hint("merge"), is_member, "left_semi")


def span_calendar(spark, start: _dt.date = SPAN_START, end: _dt.date = SPAN_END) -> DataFrame:
    """Every calendar day of the span as a one-column ``date`` table."""
    n_days = (end - start).days + 1
    return spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def daily_member_counts(membership: DataFrame, calendar: DataFrame) -> DataFrame:
    """Members per calendar day, zero on days without any; also those lacking an id."""
    counts = membership.groupBy("date").agg(
        F.count("ticker").alias("n_members"),
        F.count_if(F.col("cik").isNull()).alias("n_without_id"),
    )
    return calendar.join(counts, "date", "left").select(
        "date",
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce("n_without_id", F.lit(0)).cast("bigint").alias("n_without_id"),
    )


def entity_universe(spans: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every ticker ever a member in the span, with its id and first and last member days.

    ``for_filings`` marks rows with an id: filings are fetched per (ticker, id).
    """
    ids = crosswalk.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min("cik").alias("cik"))
    seen = spans.groupBy("ticker").agg(
        F.min("valid_from").alias("first_date"), F.max("valid_to").alias("last_date")
    )
    return seen.join(ids, "ticker", "left").select(
        "ticker", "cik", "first_date", "last_date", F.col("cik").isNotNull().alias("for_filings")
    )
