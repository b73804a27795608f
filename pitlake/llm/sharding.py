"""Even shards by sampled splitters.

Records are keyed by a hash of their text, so equal texts lie side by side. A
sample in which a record's chance grows with its size gives the quantiles that cut
the key space into ranges of about equal bytes. Ranges that turn out overfull, as with
a text that a third of all records share, are subdivided. The ranges' totals then
place every record on one line of bytes, which is cut into equal shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.llm.common import ship_with_tasks
from pitlake.session import materialize

ship_with_tasks(__name__)

RANGE_ROWS = 20_000
# Bound on the splitters, and so on the sample that reaches the driver.
MAX_RANGES, SAMPLES_PER_RANGE = 4096, 20


def sampled_splitters(rows: DataFrame, ranges: int, total_size: int) -> np.ndarray:
    """``ranges - 1`` keys that cut ``rows`` (``key``, ``size``, ``tie``) into ranges of about equal size."""
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("key", "tie"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance * total_size < F.col("size") * wanted).select("key").limit(2 * wanted + 100)
    keys = np.sort(np.array([r[0] for r in sample.collect()], np.int64))
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges]) if len(keys) else keys


def shard_by_size(rows: DataFrame, shards: int) -> DataFrame:
    """Put every row in one of ``shards`` shards of about equal total ``size``.

    ``rows`` has ``key`` (a long; equal keys are kept together where that fits), ``tie`` (orders rows of
    one key) and a positive ``size``; other columns pass through and should be few, as rows are written
    once. Adds ``shard`` and ``slot``, the row's place in its shard, without gaps from 0. A shard's total is off by
    one row's size at most. An empty table stays empty.
    """
    rows = materialize(rows)
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(MAX_RANGES, max(shards, -(-count // RANGE_ROWS)))
    splitters = sampled_splitters(rows, ranges, total)

    @F.pandas_udf("long")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), "right"))

    ranged = rows.withColumn("range", range_of("key"))
    pieces = ranged.groupBy("range").agg(F.ceil(F.count("*") / (2 * RANGE_ROWS)).alias("pieces"))
    divided = ranged.join(F.broadcast(pieces), "range")  # MAX_RANGES rows at most
    divided = divided.withColumn("piece", F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("tie", "key"), "pieces")).otherwise(0)).drop("pieces")

    totals = divided.groupBy("range", "piece").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)  # a row for each piece
    starts = totals.select("range", "piece", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("rows", "bytes")])
    within = Window.partitionBy("range", "piece").orderBy("key", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = divided.join(starts, ["range", "piece"]).withColumns(
        {
            "place": F.col("rows_before") + F.count("*").over(within),
            "middle": 2 * (F.col("bytes_before") + F.coalesce(F.sum("size").over(within), F.lit(0))) + F.col("size"),
        }
    )
    shard = F.least(F.lit(shards - 1), F.floor(F.col("middle") * shards / F.lit(2 * max(total, 1))).cast("int"))
    placed = materialize(placed.withColumn("shard", shard).drop("range", "piece", "rows_before", "bytes_before", "middle"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("place") - F.col("first_place")).drop("place", "first_place")
