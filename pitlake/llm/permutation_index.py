"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by its nearest pivots in order. Near vectors see the pivots in nearly the same
order, so candidates are ranked by the footrule distance of these orders: how far each pivot has
moved, summed. Every pivot has an inverted file of the vectors that it is near to, with its place in their orders.
Of pivots that two vectors share, the later place alone counts (see :func:`shared_places`), so a query reads
the files of its own pivots only. Candidates within the fitted distance are ranked again by their inner product.

Largest inner products become nearest points if each vector gets one more component that
brings all to the same length; a query's is zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.llm.common import ship_with_tasks
from pitlake.llm.vector_blocks import BLOCK_ROWS, QUERY_ROWS, Arrays, each_against_all, is_finite, packed
from pitlake.session import materialize

ship_with_tasks(__name__)

PIVOTS, PREFIX = 128, 32
# Rows on which the distance limit is fitted, those that serve as queries there, and the share of true neighbours within it.
SAMPLE_ROWS, SAMPLE_QUERIES, TARGET_RECALL = 1 << 14, 256, 0.96


@dataclass(frozen=True)
class PermutationIndex:
    """``blocks`` hold all vectors and their inverted files; ``pivots`` and ``limit`` were fitted on a sample."""

    blocks: DataFrame
    pivots: np.ndarray
    limit: int
    rows: int
    width: int


def searchable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part: with an id and finite components, not all zero."""
    x = F.col("vector").cast("array<double>")
    rows = vectors.select(F.col("id").cast("long").alias("id"), x.alias("vector"))
    return rows.where(F.col("id").isNotNull() & is_finite(F.col("vector"))).where(F.exists("vector", lambda x: x != 0))


def squared_length(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x)


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that makes all as long as the longest."""
    rest = np.maximum(0.0, longest - (vectors * vectors).sum(1))
    return np.column_stack((vectors, np.sqrt(rest)))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, the nearest first."""
    return np.argsort(-(vectors @ pivots.T), 1, kind="stable")[:, :prefix]


def shared_places(order: np.ndarray, files: np.ndarray, places: np.ndarray, starts: np.ndarray, rows: int) -> np.ndarray:
    """How alike each row's pivots are to a query's, from the inverted files of the latter.

    A pivot outside the first ``n`` counts as at place ``n``. The footrule distance of two orders is then
    ``n * (n + 1)`` less twice the sum of ``n - max(i, j)`` over the pivots at place ``i`` in one and ``j`` in the other.
    """
    n, shared = len(order), np.zeros(rows, np.uint16)
    for i, pivot in enumerate(order.tolist()):
        of_pivot = slice(starts[pivot], starts[pivot + 1])
        shared[files[of_pivot]] += n - np.maximum(places[of_pivot], i).astype(np.uint16)
    return shared


def inverted(orders: np.ndarray, pivots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows by pivot, the pivot's place in each, and where each pivot's file begins."""
    by_pivot = np.argsort(orders, axis=None, kind="stable")
    starts = np.concatenate(([0], np.cumsum(np.bincount(orders.ravel(), minlength=pivots))))
    rows, places = np.divmod(by_pivot, max(1, orders.shape[1]))
    return rows.astype(np.uint16), places.astype(np.uint8), starts


def build_index(vectors: DataFrame, neighbours: int, pivots: int = PIVOTS, prefix: int = PREFIX) -> PermutationIndex:
    """Index every usable row of ``vectors`` (``id``, ``vector``) for searches of ``neighbours`` rows.

    Pivots and the distance limit come from at most ``SAMPLE_ROWS`` rows, chosen by a hash of the id. A row's nearest
    neighbours in the whole table are at least as near as the same share of its neighbours in the sample, so the limit
    found there holds for larger tables. Repeated rows are indexed as often as they occur; an empty table gives an empty index.
    """
    rows = searchable(vectors)
    found = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(squared_length(F.col("vector")))).first()
    count, width, longest = found[0], found[1] or 1, found[2] or 0.0
    chosen = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE_ROWS).select("vector").collect()
    sample = np.zeros((len(chosen), width))
    for k, (vector,) in enumerate(chosen):
        sample[k, : len(vector)] = vector
    sample = lengthened(sample, longest)
    points = np.unique(sample, axis=0)
    points = points[np.random.default_rng(1).permutation(len(points))[:pivots]]
    prefix = min(prefix, len(points))
    limit = fitted_limit(sample, points, prefix, max(1, -(-neighbours * len(sample) // max(1, count))))

    def describe(block: Arrays) -> Arrays:
        orders = nearest_pivots(lengthened(block["vector"], longest), points, prefix)
        files, places, starts = inverted(orders, len(points))
        return block | {"files": files, "places": places, "starts": starts}

    return PermutationIndex(packed(rows, count, width, BLOCK_ROWS, describe), points[:, :width], limit, count, width)


def fitted_limit(sample: np.ndarray, pivots: np.ndarray, prefix: int, neighbours: int) -> int:
    """The shared places that ``TARGET_RECALL`` of the sample's true neighbours have at least."""
    if len(sample) < 2:
        return 0
    files, places, starts = inverted(nearest_pivots(sample, pivots, prefix), len(pivots))
    queries, seen = sample[:SAMPLE_QUERIES].copy(), []
    queries[:, -1] = 0
    for k, (query, order) in enumerate(zip(queries, nearest_pivots(queries, pivots, prefix))):
        score = sample @ query
        score[k] = -np.inf
        near = np.argsort(-score, kind="stable")[: min(neighbours, len(sample) - 1)]
        seen.append(shared_places(order, files, places, starts, len(sample))[near])
    return int(np.quantile(np.concatenate(seen), 1 - TARGET_RECALL, method="lower"))


def _found(index: PermutationIndex, queries: DataFrame, neighbours: int, limit: int) -> DataFrame:
    width, pivots, prefix = index.width, index.pivots, min(PREFIX, len(index.pivots))

    def compare(query: dict, block: dict) -> Arrays:
        ids, vectors = np.frombuffer(block["id"], np.int64), np.frombuffer(block["vector"]).reshape(-1, width)
        files, places = np.frombuffer(block["files"], np.uint16), np.frombuffer(block["places"], np.uint8)
        starts, out = np.frombuffer(block["starts"], np.int64), []
        asked = np.frombuffer(query["vector"]).reshape(-1, width)
        for own, vector, order in zip(np.frombuffer(query["id"], np.int64), asked, nearest_pivots(asked, pivots, prefix)):
            near = np.flatnonzero((shared_places(order, files, places, starts, len(ids)) >= limit) & (ids != own))
            # Sums by row give equal vectors equal scores, which a matrix product may not.
            score = (vectors[near] * vector).sum(1)
            if len(near) > neighbours:
                best = score >= np.partition(score, -neighbours)[-neighbours]
                near, score = near[best], score[best]
            first = np.lexsort((ids[near], -score))[:neighbours]
            out.append((np.full(len(first), own), ids[near[first]], score[first]))
        return dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out))))

    found = each_against_all(queries, index.blocks, compare, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours)


def search(index: PermutationIndex, queries: DataFrame, neighbours: int) -> DataFrame:
    """The rows with the largest inner products found for each row of ``queries`` (``id``, ``vector``).

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, ties in the order of ids. Rows with the query's own id are no
    candidates. A query with fewer than ``neighbours`` rows within the distance limit is searched again among all rows.
    Queries that aren't usable have no result; of queries with equal ids the first vector is used.
    """
    asked = searchable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.withColumn("vector", F.slice("vector", 1, index.width))
    found = materialize(_found(index, packed(asked, asked.count(), index.width, QUERY_ROWS, dict), neighbours, index.limit))
    full = found.where(F.col("rank") == min(neighbours, index.rows - 1)).select(F.col("query_id").alias("id"))
    short = materialize(asked.join(full, "id", "left_anti"))
    missing = short.count()
    if missing:
        again = _found(index, packed(short, missing, index.width, QUERY_ROWS, dict), neighbours, 0)
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(again)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")
