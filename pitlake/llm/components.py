"""Connected components of a distributed edge list."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.llm.common import ship_with_tasks
from pitlake.session import materialize

ship_with_tasks(__name__)

# Nodes that a task remembers while it drops links.
FOREST_NODES = 500_000


def spanning_links(pairs: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between longs with the same components as ``pairs``, but fewer.

    Each task keeps a link only if it joins two of the task's trees. A group in which all are linked with all so leaves a task
    with fewer links than members. After FOREST_NODES nodes a task starts new trees, which only keeps more links.
    """

    def keep(parts):
        parent = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for part in parts:
            kept = []
            for a, b in zip(part.column("a").to_pylist(), part.column("b").to_pylist()):
                root_a, root_b = root(a), root(b)
                if root_a != root_b:
                    parent[root_a] = root_b
                    kept.append((a, b))
            if len(parent) > FOREST_NODES:
                parent.clear()
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in kept], pa.int64()) for k in (0, 1)], ["a", "b"])

    return pairs.select("a", "b").mapInArrow(keep, "a long, b long")


def _larger_first(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, root)`` for every node with an edge; ``root`` is the component's smallest node.

    Alternates two steps until the edges stop changing: every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. Each
    round is two aggregations and joins whose size is the number of edges, and
    rounds grow with the logarithm of the component's diameter. Each round is
    written to the shared checkpoint folder. Self-loops and repeated edges
    are ignored; without edges the result is empty.
    """
    pairs, seen = materialize(_larger_first(edges, a, b)), None
    while True:
        digest = pairs.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
        if digest == seen:
            break
        seen = digest
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = materialize(small.union(lowest).distinct())
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
