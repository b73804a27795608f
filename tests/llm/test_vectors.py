"""Hard negatives and nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlake.llm import hard_negatives as hn
from pitlake.llm import permutation_index as pi
from pitlake.llm.queries import mined_negatives, nearest_embeddings

NAN, INF = float("nan"), float("inf")


def plain_negatives(rows, is_anchor, positives=5, negatives=10):
    found = []
    for anchor, label, vector in (r for r in rows if is_anchor(r[0])):
        scores = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [(s, i) for s, i, other in scores if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            found += [(anchor, positive, k, i, -score, -s) for k, (s, i) in enumerate(fit[:negatives], 1)]
    return sorted(found)


def test_segment_bounds_hold():
    vectors = np.random.default_rng(1).normal(1, 30, (60, 64)).round()
    a = hn.summaries(vectors) | {"vector": vectors}
    pairs = tuple(x.ravel() for x in np.indices((60, 60)))
    exact = (vectors @ vectors.T).ravel()
    for level, parts in enumerate(hn.SEGMENTS):
        middle, spread = (hn.products(a[f"{c}{level}"], a[f"{c}{level}"], pairs) for c in ("mean", "deviation"))
        assert (middle - spread <= exact + 1e-6).all() and (exact <= middle + spread + 1e-6).all()
    kept = hn.possible(a, a, pairs, np.full(60, 20_000.0), np.full(60, 30_000.0))
    assert {p for p, s in zip(zip(*pairs), exact) if 20_000 <= s <= 30_000} <= set(zip(*kept))
    assert len(kept[0]) < len(exact)


def test_negatives_of_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(k, int(k % 3), [int(x) for x in rng.integers(-9, 10, 5)]) for k in range(90)]
    rows += [(200 + k, 1, rows[4][2]) for k in range(7)]  # ties
    odd = [(300, None, [1, 2]), (None, 1, [9, 9, 9, 9, 9]), (301, 1, None), (302, 1, [1, None]), (303, 2, []), (304, 0, [7])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, label int, vector array<long>, score string")
    found = hn.hard_negatives(table, table.where("id % 10 = 0").union(table.where("id = 20")))
    whole = rows + [(303, 2, [0] * 5), (304, 0, [7, 0, 0, 0, 0])]
    assert sorted(map(tuple, found.collect())) == plain_negatives(whole, lambda i: i % 10 == 0)
    assert hn.hard_negatives(table.limit(0), table.limit(0)).count() == 0


def embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return [(r.vec_id, r.label, r.embedding) for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]


def test_negatives_of_a_table(spark, odd):
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, [int(np.floor(256 * x)) for x in v]) for i, label, v in embeddings(spark, odd) if label is not None]
    assert sorted(map(tuple, mined_negatives(spark, odd).collect())) == plain_negatives(rows, lambda i: i % 100 == 0)


def test_shared_places_give_the_footrule_distance():
    rng = np.random.default_rng(4)
    orders = np.array([rng.permutation(12)[:5] for _ in range(50)])
    files, places, starts = pi.inverted(orders, 12)
    shared = pi.shared_places(orders[0], files, places, starts, 50)
    place = lambda order, pivot: list(order).index(pivot) if pivot in order else 5
    footrule = [sum(abs(place(orders[0], p) - place(o, p)) for p in range(12)) for o in orders]
    assert (5 * 6 - 2 * shared.astype(int)).tolist() == footrule


def test_neighbours_of_a_table(spark, odd):
    rows = [(i, np.array(v)) for i, _, v in embeddings(spark, odd) if any(v)]
    found, hits, wanted = {}, 0, 0
    for query, rank, near, score in nearest_embeddings(spark, odd).collect():
        found.setdefault(query, {})[rank] = (near, score)
    assert set(found) == {i for i, _ in rows if i % 20 == 0}
    vectors = dict(rows)
    for query, own in found.items():
        near = [own[k] for k in range(1, 21)]
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and query not in dict(near)
        assert [s for _, s in near] == pytest.approx([vectors[query] @ vectors[i] for i, _ in near])
        best = sorted((-(v @ vectors[query]), i) for i, v in rows if i != query)[:20]
        hits, wanted = hits + len({i for _, i in best} & set(dict(near))), wanted + 20
    assert hits >= 0.9 * wanted


def test_few_equal_and_odd_vectors(spark):
    rows = [(k, [1.0, 0.0]) for k in range(6)] + [(9, [0.0, 50.0]), (10, [0.0, 0.0]), (11, None), (12, [NAN, 1.0]), (13, [INF, 1.0]), (None, [1.0, 1.0]), (14, [2.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "id long, vector array<float>, query_id int")
    index = pi.build_index(table, 7)
    found = {}
    for query, _, near, score in pi.search(index, table.where("id in (3, 9, 11)"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(query, []).append((near, score))
    assert found == {3: [(14, 2.0), *((k, 1.0) for k in (0, 1, 2, 4, 5)), (9, 0.0)], 9: [(k, 0.0) for k in (0, 1, 2, 3, 4, 5, 14)]}
    assert pi.search(pi.build_index(table.limit(0), 3), table, 3).count() == 0
    assert pi.search(index, table.where(F.lit(False)), 3).count() == 0
