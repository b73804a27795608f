"""Hard negatives: rows of another label that score close to an anchor's positives, but not too close.

Scores are integer inner products. Most pairs are ruled out by summaries before they are scored. A vector is cut into
segments, and each segment's mean and deviation are stored. For two segments of length n the inner product lies between
n * (mean * mean' - deviation * deviation') and n * (mean * mean' + deviation * deviation'); sums over
the segments bound the score. Segments are refined level by level, and only pairs whose bounds
still allow a place in the result are scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.llm.common import ship_with_tasks
from pitlake.llm.vector_blocks import BLOCK_ROWS, QUERY_ROWS, Arrays, each_against_all, is_finite, packed
from pitlake.session import materialize

ship_with_tasks(__name__)

# Segments of each level; vectors are filled up with zeros to a multiple of the last.
SEGMENTS = (4, 16, 32)
# Rows of each block that are scored first; their best give the limits for the rest.
FIRST_ROWS = 1024


def summaries(vectors: np.ndarray) -> Arrays:
    """Per level the means and deviations of all segments, times the root of their length."""
    out = {}
    for level, parts in enumerate(SEGMENTS):
        segments = vectors.reshape(len(vectors), parts, vectors.shape[1] // parts)
        root = np.sqrt(segments.shape[2])
        out[f"mean{level}"], out[f"deviation{level}"] = segments.mean(2) * root, segments.std(2) * root
    return out


def products(a: np.ndarray, b: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Inner products of pairs of rows; one matrix product where many pairs are asked for."""
    if 16 * len(pairs[0]) > len(a) * len(b):
        return (a @ b.T)[pairs]
    return np.einsum("ij,ij->i", a[pairs[0]], b[pairs[1]])


def possible(a: Arrays, b: Arrays, pairs: tuple[np.ndarray, np.ndarray], low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose score may lie from ``low`` to ``high``, which are given per row of ``a``."""
    for level in range(len(SEGMENTS)):
        middle = products(a[f"mean{level}"], b[f"mean{level}"], pairs)
        spread = products(a[f"deviation{level}"], b[f"deviation{level}"], pairs)
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # rounding
        may = (middle + spread >= low[pairs[0]]) & (middle - spread <= high[pairs[0]])
        pairs = pairs[0][may], pairs[1][may]
    return pairs


def best(anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of each anchor's ``most`` first scores, the highest first, ties in the order of ids."""
    order = np.lexsort((ids, -scores, anchor))
    own = anchor[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < most]


def _arrays(block: dict) -> Arrays:
    matrices = ("vector", "mean", "deviation")
    out = {c: np.frombuffer(data, np.int64) for c, data in block.items() if not c.startswith(matrices)}
    rest = {c: np.frombuffer(data).reshape(len(out["id"]), -1) for c, data in block.items() if c not in out}
    return out | rest


def _first_of_all(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The first ``most`` rows of each group with their rank, from the first of each block."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a range of scores.

    Both tables have ``id``, ``label`` and ``vector``, an array of whole numbers. An anchor's positives are the ``positives``
    rows of its label with the highest scores; a negative's score is ``least_percent`` to ``most_percent`` of its positive's. Ties go to
    the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id or label, and those whose vector is null or has null or infinite components, take no part. Short
    vectors end in zeros. A repeated row counts as often as it occurs, a repeated anchor once (of several rows with
    its id the smallest), and rows with the anchor's id are neither. Scores are exact below 2**53.
    """
    whole = lambda rows: rows.select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")
    ).where("id is not null and label is not null").where(is_finite(F.col("vector")))
    rows, chosen = whole(vectors), whole(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    count, longest = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(1, -(-(longest or 0) // SEGMENTS[-1])) * SEGMENTS[-1]
    blocks = packed(rows, count, width, BLOCK_ROWS, lambda block: block | summaries(block["vector"]))
    chosen = chosen.withColumn("vector", F.slice("vector", 1, width))
    asked = packed(chosen, chosen.count(), width, QUERY_ROWS, lambda block: block | summaries(block["vector"]))

    def scored(a: Arrays, b: Arrays, pairs, low, high):
        pairs = possible(a, b, pairs, low, high)
        score = products(a["vector"], b["vector"], pairs)
        within = (score >= low[pairs[0]]) & (score <= high[pairs[0]])
        return pairs[0][within], pairs[1][within], score[within]

    def same_label(query: dict, block: dict) -> Arrays:
        a, b = _arrays(query), _arrays(block)
        eligible = (a["label"][:, None] == b["label"]) & (a["id"][:, None] != b["id"])
        low, high = np.full(len(a["id"]), -np.inf), np.full(len(a["id"]), np.inf)
        first = np.nonzero(eligible[:, :FIRST_ROWS])
        score = products(a["vector"], b["vector"][:FIRST_ROWS], first)
        top = best(first[0], b["id"][first[1]], score, positives)
        full = np.bincount(first[0][top], minlength=len(low)) == positives
        np.minimum.at(high, first[0][top], score[top])
        low[full], high[:] = high[full], np.inf
        i, j, score = scored(a, b, np.nonzero(eligible), low, high)
        top = best(i, b["id"][j], score, positives)
        return {"anchor_id": a["id"][i[top]], "id": b["id"][j[top]], "score": score[top].astype(np.int64)}

    near = _first_of_all(each_against_all(asked, blocks, same_label, "anchor_id long, id long, score long"), ["anchor_id"], positives)
    near = materialize(near.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    # The range of scores for each positive's negatives: from low0 to high0 for the first. An empty one stands for a missing positive.
    scores = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
    ranged = chosen.join(scores.withColumnRenamed("anchor_id", "id"), "id")
    for k in range(positives):
        score = F.col("scores")[k + 1]
        ranged = ranged.withColumn(f"low{k}", F.coalesce(F.ceil(score * least_percent / 100), F.lit(1)))
        ranged = ranged.withColumn(f"high{k}", F.coalesce(F.floor(score * most_percent / 100), F.lit(0)))
    ranged = ranged.drop("scores")
    asked = packed(ranged, ranged.count(), width, QUERY_ROWS, lambda block: block | summaries(block["vector"]))

    def other_label(query: dict, block: dict) -> Arrays:
        a, b = _arrays(query), _arrays(block)
        eligible = (a["label"][:, None] != b["label"]) & (a["id"][:, None] != b["id"])
        first = np.nonzero(eligible[:, :FIRST_ROWS])
        score = products(a["vector"], b["vector"][:FIRST_ROWS], first)
        ranges = [(a[f"low{k}"], a[f"high{k}"]) for k in range(positives)]
        low, high = np.full(len(a["id"]), np.inf), np.max([h for _, h in ranges], 0)
        for lowest, highest in ranges:
            within = np.flatnonzero((score >= lowest[first[0]]) & (score <= highest[first[0]]))
            top = within[best(first[0][within], b["id"][first[1][within]], score[within], negatives)]
            full = np.bincount(first[0][top], minlength=len(low)) == negatives
            worst = np.full(len(low), np.inf)
            np.minimum.at(worst, first[0][top], score[top])
            low = np.where(lowest > highest, low, np.minimum(low, np.where(full, worst, lowest)))
        i, j, score = scored(a, b, np.nonzero(eligible), low, high)
        found = []
        for k, (lowest, highest) in enumerate(ranges, 1):
            within = np.flatnonzero((score >= lowest[i]) & (score <= highest[i]))
            top = within[best(i[within], b["id"][j[within]], score[within], negatives)]
            found.append((a["id"][i[top]], np.full(len(top), k), b["id"][j[top]], score[top].astype(np.int64)))
        return dict(zip(("anchor_id", "place", "id", "score"), map(np.concatenate, zip(*found))))

    far = each_against_all(asked, blocks, other_label, "anchor_id long, place long, id long, score long")
    far = _first_of_all(far, ["anchor_id", "place"], negatives)
    return far.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
