"""Mixing sources to target weights by Sainte-Laguë apportionment.

Words are dealt out in equal blocks. Each source gets as many blocks as its
target earns by highest quotients; within a source, shards of its documents get
theirs in the same way. A shard's quota is a whole number of passes over its
documents, and for the rest a run of blocks in a seeded order of the documents.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.llm.common import WORD, ship_with_tasks

ship_with_tasks(__name__)

SHARD_ROWS = 20_000
MAX_BLOCK = 1024


def apportion(votes: list[float], seats: int) -> list[int]:
    """Sainte-Laguë: seats go one by one to the highest quotient ``votes / (2 * seats so far + 1)``; ties to the first."""
    total = sum(votes)
    if not total or not seats:
        return [0] * len(votes)
    # Rounding the exact shares gives everyone with a quotient above a common one; only the last few seats differ.
    won = [int(v * seats / total + 0.5) for v in votes]
    missing = seats - sum(won)
    if missing > 0:
        queue = [(-v / (2 * s + 1), k) for k, (v, s) in enumerate(zip(votes, won))]
        heapq.heapify(queue)
        for _ in range(missing):
            _, k = heapq.heappop(queue)
            won[k] += 1
            heapq.heappush(queue, (-votes[k] / (2 * won[k] + 1), k))
    else:
        queue = [(v / (2 * s - 1), -k) for k, (v, s) in enumerate(zip(votes, won)) if s]
        heapq.heapify(queue)
        for _ in range(-missing):
            _, k = heapq.heappop(queue)
            won[-k] -= 1
            if won[-k]:
                heapq.heappush(queue, (votes[-k] / (2 * won[-k] - 1), k))
    return won


def capped_targets(sizes: list[int], weights: list[float], share: float, max_repeats: float) -> list[float]:
    """Split ``share`` of all sizes by weight; a target above ``max_repeats`` sizes stops there and its excess is split anew."""
    left, targets, free = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        total = sum(weights[k] for k in free)
        full = {k for k in free if left * weights[k] >= max_repeats * sizes[k] * total}
        if not full:
            for k in free:
                targets[k] = left * weights[k] / total
            break
        for k in full:
            targets[k] = float(max_repeats * sizes[k])
            left -= targets[k]
        free -= full
    return targets


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: list, cycle: tuple[float, ...] = (3, 1, 2)) -> dict:
    """Weights for sources in code-point order, null last, repeating ``cycle``."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[k % len(cycle)] for k, s in enumerate(ordered)}


def mix(rows: DataFrame, weights=cycling_weights, share: float = 1.5, max_repeats: int = 2, seed: int = 1) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``rows`` has ``source``, ``size`` (words) and ``order_key``, which names a row; other columns pass through.
    ``weights`` maps the list of sources to their weights. Adds ``source_size``,
    ``target`` and ``taken``. A source's words taken are within a block of its target; no document
    gives more than ``max_repeats`` times its size. Sources must be few enough to list;
    a null source is one of its own. Equal rows may be taken differently from each other.
    """
    spark = rows.sparkSession
    sources = [tuple(r) for r in rows.groupBy("source").agg(F.sum("size"), F.count("*")).collect()]
    sources.sort(key=lambda r: (r[0] is None, r[0] or ""))
    by_source = weights([r[0] for r in sources])
    targets = capped_targets([r[1] for r in sources], [by_source[r[0]] for r in sources], share, max_repeats)
    # Blocks are equal for all sources, and small against the smallest target.
    block = max(1, min([MAX_BLOCK, *(int(t / 400) for t in targets if t > 0)]))
    quotas = apportion(targets, round(sum(targets) / block))
    plan = [(k, r[0], r[1], t, q * block, -(-r[2] // SHARD_ROWS)) for k, (r, t, q) in enumerate(zip(sources, targets, quotas))]
    plan = spark.createDataFrame(plan, "source_no long, planned_source string, source_size long, target double, source_quota long, shards long")

    order = F.xxhash64(F.lit(seed), "order_key")
    placed = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned_source")))  # a row per source
    placed = placed.withColumn("shard", F.pmod(order, F.col("shards"))).withColumn("shard_order", F.xxhash64(F.lit(seed + 1), "order_key"))

    def deal(shards: pd.DataFrame) -> pd.DataFrame:
        won = apportion(shards["shard_size"].tolist(), int(shards["source_quota"].iloc[0]) // block)
        return shards.assign(quota=[q * block for q in won])[["source_no", "shard", "shard_size", "quota"]]

    sizes = placed.groupBy("source_no", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    dealt = sizes.groupBy("source_no").applyInPandas(deal, "source_no long, shard long, shard_size long, quota long")
    placed = placed.join(dealt, ["source_no", "shard"])

    earlier = Window.partitionBy("source_no", "shard").orderBy("shard_order", "order_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    quota = F.least("quota", F.col("shard_size") * max_repeats)
    passes = F.when(F.col("shard_size") > 0, F.floor(quota / F.col("shard_size"))).otherwise(0)
    rest = quota - passes * F.col("shard_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return placed.withColumn("taken", taken.cast("long")).drop("source_no", "shard", "planned_source", "source_quota", "shards", "shard_order", "shard_size", "quota")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as it is taken, with all its columns.

    Documents are taken whole: where a run of blocks ends within one, it counts if at least half of its words are
    taken. Texts without words have no size and are left out.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = docs.select(doc, "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("order_key"))
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    taken = mix(rows, **options).where("taken > 0").select("doc", F.explode(F.array_repeat(F.lit(1), times)))
    return taken.select(*[F.col(f"doc.`{c}`") for c in docs.columns])
