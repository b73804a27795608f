"""As-of join: each left row with the latest right row at or before its time.

Spark has no as-of join on DataFrames, and an inequality join grows as days
times filings.  Instead both sides are stacked into one stream per key,
ordered by time with right rows first on ties, and a running
``last(struct, ignorenulls)`` carries the latest right row forward.  The work
is one shuffle by key and one sort, linear in the rows.  The right row is
packed into one struct so that its own NULLs are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_on: str,
    right_on: str,
    right_columns: list[str] | None = None,
) -> DataFrame:
    """Left rows with the columns of the right row of the same ``by`` having the greatest
    ``right_on <= left_on``; NULLs where none exists.

    ``right`` must be unique per ``(by, right_on)``.  Output keeps every left
    row and appends ``right_columns`` (default: all right columns but ``by``).
    """
    if right_columns is None:
        right_columns = [c for c in right.columns if c != by]
    left_cols = left.columns
    packed_right = right.select(
        F.col(by).alias("_k"),
        F.col(right_on).alias("_t"),
        F.lit(0).alias("_side"),
        F.struct(*[F.col(c) for c in right_columns]).alias("_r"),
        F.lit(None).cast(left.select(F.struct(*left_cols)).schema[0].dataType).alias("_l"),
    )
    packed_left = left.select(
        F.col(by).alias("_k"),
        F.col(left_on).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(packed_right.schema["_r"].dataType).alias("_r"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
    )
    w = (
        Window.partitionBy("_k")
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    stacked = packed_right.unionByName(packed_left)
    matched = stacked.withColumn("_m", F.last("_r", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    # The key comes from the window's partition column, so that a filter on it moves below the window.
    return matched.select(
        *[F.col("_k" if c == by else f"_l.{c}").alias(c) for c in left_cols],
        *[F.col(f"_m.{c}").alias(c) for c in right_columns],
    )
