"""TTM fundamentals, as-of join, valuation ratios and the analyses."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from pitlake.functions.ratios import market_cap, pb_ratio, pe_ratio
from pitlake.operators import analytics as an
from pitlake.operators import fundamentals as fu
from pitlake.operators.asof import asof_join
from pitlake.schemas import METRICS

D = dt.date


def _panel(spark, rows):
    """Rows of (ticker, filing_date, period_end, form, cik, {metric: value})."""
    out = [(t, "000000000" + str(i % 2), fd, pe, form, *[m.get(k) for k in METRICS]) for i, (t, fd, pe, form, m) in enumerate(rows)]
    schema = "ticker string, cik string, filing_date date, period_end date, form string, " + ", ".join(f"{k} double" for k in METRICS)
    return spark.createDataFrame(out, schema)


def test_trailing_sum_over_five_quarters(spark):
    # The fifth quarter pushes the first out of the sum; a missing revenue adds nothing.
    ends = [D(2018, 3, 31), D(2018, 6, 30), D(2018, 9, 30), D(2018, 12, 31), D(2019, 3, 31)]
    revenue, income = [7.0, 11.0, None, 17.0, 19.0], [1.0, 2.0, 4.0, 8.0, 16.0]
    panel = _panel(
        spark,
        [("Q", end + dt.timedelta(days=40), end, "10-Q", {"revenue": r, "net_income": n}) for end, r, n in zip(ends, revenue, income)],
    )
    ttm = fu.ttm_fundamentals(fu.period_collapse(panel), ["revenue", "net_income"]).orderBy("filing_date").collect()
    assert [r.net_income for r in ttm] == [1.0, 3.0, 7.0, 15.0, 30.0]
    assert ttm[3].revenue == 35.0 and ttm[4].revenue == 47.0
    assert ttm[4].period_end == ends[4]


def test_period_collapse_mixes_filings(spark):
    panel = _panel(
        spark,
        [
            ("A", D(2020, 2, 1), D(2019, 12, 31), "10-K", {"revenue": 10.0, "capex": 1.0}),
            ("A", D(2021, 2, 1), D(2019, 12, 31), "10-K", {"revenue": None, "capex": 2.0}),
        ],
    )
    row = fu.period_collapse(panel).collect()[0]
    assert (row.revenue, row.capex, row.filing_date) == (10.0, 2.0, D(2021, 2, 1))


def test_later_filing_reaches_earlier_rows(spark):
    panel = _panel(
        spark,
        [
            ("A", D(2020, 12, 1), D(2020, 3, 31), "10-Q", {"revenue": 10.0}),
            ("A", D(2020, 8, 1), D(2020, 6, 30), "10-Q", {"revenue": 20.0}),
        ],
    )
    ttm = {r.filing_date: r.revenue for r in fu.ttm_fundamentals(fu.period_collapse(panel), ["revenue"]).collect()}
    assert ttm == {D(2020, 8, 1): 30.0, D(2020, 12, 1): 10.0}


def _naive_asof(left, right):
    out = []
    for k, t, v in left:
        cands = [r for r in right if r[0] == k and r[1] <= t]
        best = max(cands, key=lambda r: r[1]) if cands else None
        out.append((k, t, v, best[1] if best else None, best[2] if best else None))
    return sorted(out, key=str)


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(5)
    left = [(rng.choice("ABC"), D(2020, 1, 1) + dt.timedelta(days=rng.randrange(60)), float(i)) for i in range(300)]
    right_keys = {(rng.choice("ABD"), D(2020, 1, 1) + dt.timedelta(days=rng.randrange(60))) for _ in range(40)}
    right = [(k, t, None if i % 5 == 0 else float(i)) for i, (k, t) in enumerate(sorted(right_keys))]
    ldf = spark.createDataFrame(left, "k string, t date, v double")
    rdf = spark.createDataFrame(right, "k string, ft date, x double")
    got = asof_join(ldf, rdf, "k", "t", "ft").collect()
    assert len(got) == len(left)
    assert sorted((tuple(r) for r in got), key=str) == _naive_asof(left, right)


def test_asof_keeps_matched_nulls(spark):
    left = spark.createDataFrame([("A", D(2020, 1, 10))], "k string, t date")
    right = spark.createDataFrame([("A", D(2020, 1, 1), 5.0), ("A", D(2020, 1, 5), None)], "k string, ft date, x double")
    row = asof_join(left, right, "k", "t", "ft").collect()[0]
    assert (row.ft, row.x) == (D(2020, 1, 5), None)


def test_ratio_edges(spark):
    rows = [
        ("A", 36.0, 7.0, 9.0, 4.5, 63.0, 2.0),
        ("B", 12.5, None, 8.0, -0.5, 40.0, 1.0),
        ("C", 21.0, 3.0, 4.0, 3.0, -7.0, 1.0),
        ("D", 5.0, 1.0, 1.0, 0.01, 1.0, 1.0),
        ("E", 500.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("F", 501.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("G", 10.0, 0.0, 0.0, 1.0, 5.0, 1.0),
    ]
    df = spark.createDataFrame(
        rows, "ticker string, close double, shares_diluted double, shares_basic double, eps_diluted double, "
        "stockholders_equity double, cum_split_factor double",
    )
    got = {r.ticker: (r.m, r.pe, r.pb) for r in df.select("ticker", market_cap().alias("m"), pe_ratio().alias("pe"), pb_ratio().alias("pb")).collect()}
    assert got["A"] == (504.0, 16.0, 8.0)
    assert got["B"] == (100.0, None, 2.5)
    assert got["C"] == (63.0, 7.0, None)
    assert got["D"][1] is None
    assert got["E"][1] == 500.0
    assert got["F"][1] is None
    assert got["G"][2] is None


def _valid(spark, n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((
            D(2020, 1, 1) + dt.timedelta(days=i % 40), f"T{i % 13}", 10.0, rng.uniform(5, 15), rng.uniform(1, 1e3),
            None if i % 9 == 0 else rng.uniform(-10, 90), rng.uniform(0, 5), rng.uniform(1, 100), rng.uniform(-5, 5),
            None if i % 11 == 0 else rng.uniform(0, 0.1), rng.uniform(0, 100), "S" if i % 3 else None,
        ))
    schema = ("date date, ticker string, close double, adj_close double, market_cap double, pe_ratio double, "
              "pb_ratio double, revenue double, net_income double, volatility_30d double, rsi_14 double, gics_sector string")
    return spark.createDataFrame(rows, schema), rows


def test_correlations_match_numpy(spark):
    df, rows = _valid(spark)
    got = {(r.col_a, r.col_b): (r.r, r.n) for r in an.feature_correlations(df).collect()}
    assert len(got) == 49
    idx = {"market_cap": 4, "pe_ratio": 5, "volatility_30d": 9}
    for a in idx:
        for b in idx:
            pairs = [(r[idx[a]], r[idx[b]]) for r in rows if r[idx[a]] is not None and r[idx[b]] is not None]
            x, y = np.array(pairs).T
            assert math.isclose(got[(a, b)][0], float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9)
            assert got[(a, b)][1] == len(pairs)


def test_histograms_match_numpy(spark):
    df, rows = _valid(spark)
    hist = an.feature_histograms(an.histogram_series(df)).orderBy("series", "bin").collect()
    pe = [r[5] for r in rows if r[5] is not None and 0 < r[5] <= 75]
    counts, _ = np.histogram(pe, bins=50, range=(min(pe), max(pe)))
    got = [r.n for r in hist if r.series == "pe_ratio"]
    assert sum(got) == len(pe) and len(got) == 50
    assert max(abs(a - b) for a, b in zip(got, counts)) <= 1
    even = spark.createDataFrame([("pe_ratio", 0.1 * k) for k in range(601)], "series string, v double")
    values = [0.1 * k for k in range(601)]
    for r in an.feature_histograms(even).where("series = 'pe_ratio'").collect():
        assert r.n == sum(r.lo <= v < r.hi or (r.bin == 50 and v >= r.lo) for v in values)
    const = spark.createDataFrame([("pe_ratio", 3.0), ("pe_ratio", 3.0)], "series string, v double")
    one = an.feature_histograms(const).where("n > 0").collect()
    assert [(r.bin, r.n) for r in one] == [(1, 2)]


def test_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.5, 4.0, 7.0]
    series = spark.createDataFrame([("x", v) for v in vals], "series string, v double")
    rows = an.density_curves(series, points=11).orderBy("point_no").collect()
    h = float(np.std(vals, ddof=1)) * len(vals) ** (-0.2)
    for r in rows:
        exp = sum(math.exp(-0.5 * ((r.x - v) / h) ** 2) for v in vals) / (len(vals) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, exp, rel_tol=1e-9)


def test_summary_statistics_match_numpy(spark):
    df, rows = _valid(spark)
    df = df.withColumn("const", F.lit(2.0)).withColumn("empty", F.lit(None).cast("double"))
    # The low accuracy makes 400 rows enough for the sketch's bounds to be used.
    rough, fine = (an.summary_statistics(df, accuracy=n).orderBy("column").collect() for n in (100, 10_000))
    assert rough == fine
    stats = {r.column: r for r in fine}
    for name, i in (("adj_close", 3), ("pe_ratio", 5), ("volatility_30d", 9)):
        vals = np.array([r[i] for r in rows if r[i] is not None])
        s = stats[name]
        assert s.n == len(vals)
        assert math.isclose(s.std, float(np.std(vals, ddof=1)), rel_tol=1e-9)
        for q, key in ((25, "p25"), (50, "p50"), (75, "p75")):
            assert math.isclose(s[key], float(np.percentile(vals, q)), rel_tol=1e-12), (name, key)
    assert (stats["const"].p25, stats["const"].std) == (2.0, 0.0)
    assert stats["empty"].n == 0 and stats["empty"].p50 is None


def test_quartiles_outside_their_bounds_are_ranked_anew(spark, monkeypatch):
    df = spark.range(401).select(((F.col("id") * 7) % 401).cast("double").alias("x"), F.lit(3.0).alias("y"))
    ranks, asked = an._at_ranks, []

    def misled(kept, wanted):
        asked.append(len(wanted))
        return ranks(kept, [(i, q, pos, [(500.0, 600.0)] * 3 if len(asked) == 1 and i == 0 else limits) for i, q, pos, limits in wanted])

    monkeypatch.setattr(an, "_at_ranks", misled)
    found = {r.column: (r.p25, r.p50, r.p75) for r in an.summary_statistics(df, accuracy=200).collect()}
    assert found == {"x": (100.0, 200.0, 300.0), "y": (3.0, 3.0, 3.0)} and asked == [6, 3]


def test_medians_and_snapshot(spark):
    df, rows = _valid(spark)
    med = {r.date: (r.median_pe, r.n) for r in an.median_pe_by_date(df).collect()}
    d0 = D(2020, 1, 1)
    vals = [r[5] for r in rows if r[0] == d0 and r[5] is not None]
    assert med[d0] == (float(np.median(vals)), len(vals))
    approx = {r.date: r.approx_median for r in an.approx_daily_pe_median(df).collect()}
    assert approx[d0] in vals
    snap = an.latest_snapshot(df).collect()
    assert {r.date for r in snap} == {max(r[0] for r in rows)}
    top = an.top_market_cap(an.latest_snapshot(df)).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1)) and len(top) <= 10
    assert [r.market_cap for r in top] == sorted((r.market_cap for r in top), reverse=True)


def test_equal_weight_index_compounds_member_returns(spark):
    members = spark.createDataFrame([(D(2020, 1, 1), "A"), (D(2020, 1, 2), "A"), (D(2020, 1, 2), "B")], "date date, ticker string")
    rets = spark.createDataFrame(
        [("A", D(2020, 1, 1), 0.1), ("A", D(2020, 1, 2), 0.2), ("B", D(2020, 1, 2), 0.0), ("C", D(2020, 1, 2), 5.0)],
        "ticker string, date date, ret_close double",
    )
    rows = an.equal_weight_index(members, rets).orderBy("date").collect()
    assert [(r.n, round(r.ret, 12)) for r in rows] == [(1, 0.1), (2, 0.1)]
    assert math.isclose(rows[1].level, 100 * 1.1 * 1.1)
