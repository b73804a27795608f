"""Vendor prices, backfill parsing and merge, split factors and indicators."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from pitlake.operators import indicators as ind
from pitlake.operators import prices as pr

PRICE_SCHEMA = (
    "date date, ticker string, open double, high double, low double, close double, adj_close double, "
    "volume double, dividends double, stock_splits double"
)
BAR_SCHEMA = (
    "vendor_ticker string, date date, open double, high double, low double, close double, adj_close double, "
    "volume double, dividends double, stock_splits double, loaded_at timestamp"
)


def _series(spark, closes, splits=None, ticker="T", start=dt.date(2020, 1, 1)):
    splits = splits or [0.0] * len(closes)
    rows = [
        (start + dt.timedelta(days=i), ticker, c, c, c, c, c, 1.0, 0.0, s)
        for i, (c, s) in enumerate(zip(closes, splits))
    ]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def test_split_factors_example(spark):
    df = _series(spark, [10.0] * 5, [0.0, 2.0, None, 3.0, 0.0])
    rows = ind.split_columns(df).orderBy("date").collect()
    assert [r.split_shifted for r in rows] == [2.0, 1.0, 3.0, 1.0, 1.0]
    assert [r.cum_split_factor for r in rows] == [6.0, 3.0, 3.0, 1.0, 1.0]
    assert [r.split_multiplier for r in rows] == [1.0, 2.0, 1.0, 3.0, 1.0]


def _naive(closes):
    """Row-by-row definitions of the indicators, written plainly."""
    n = len(closes)
    out = {"sma_50": [], "sma_200": [], "volatility_30d": [], "rsi_14": [], "ret": []}
    rets = []
    for i in range(n):
        prev = closes[i - 1] if i > 0 else None
        cur = closes[i]
        rets.append(cur / prev - 1 if (prev not in (None, 0) and cur is not None) else None)
    for i in range(n):
        for k, m, key in ((50, 10, "sma_50"), (200, 30, "sma_200")):
            vals = [c for c in closes[max(0, i - k + 1): i + 1] if c is not None]
            out[key].append(sum(vals) / len(vals) if len(vals) >= m else None)
        vals = [r for r in rets[max(0, i - 29): i + 1] if r is not None]
        out["volatility_30d"].append(float(np.std(vals, ddof=1)) if len(vals) >= 10 else None)
        if i >= 13:
            ch = []
            for j in range(i - 13, i + 1):
                a, b = closes[j], closes[j - 1] if j > 0 else None
                ch.append(a - b if (j > 0 and a is not None and b is not None) else 0.0)
            gain = sum(max(c, 0) for c in ch) / 14
            loss = sum(max(-c, 0) for c in ch) / 14
            out["rsi_14"].append(None if loss == 0 else 100 - 100 / (1 + gain / loss))
        else:
            out["rsi_14"].append(None)
    out["ret"] = rets
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_indicators_match_row_by_row_definitions(spark):
    rng = random.Random(3)
    closes = [round(100 + rng.uniform(-20, 20), 2) for _ in range(260)]
    for i in (5, 6, 40, 41, 42, 120):
        closes[i] = None
    closes[80] = 0.0
    rows = ind.return_columns(ind.price_features(_series(spark, closes))).orderBy("date").collect()
    exp = _naive(closes)
    for key in ("sma_50", "sma_200", "volatility_30d", "rsi_14"):
        got = [r[key] for r in rows]
        assert all(_close(a, b) for a, b in zip(got, exp[key])), key
    assert all(_close(r.ret_close, e) for r, e in zip(rows, exp["ret"]))


def test_first_values_without_gaps(spark):
    closes = [100 + (i % 7) - (i % 3) * 1.5 for i in range(250)]
    rows = ind.price_features(_series(spark, closes)).orderBy("date").collect()
    first = {k: next(i for i, r in enumerate(rows) if r[k] is not None) + 1 for k in ("sma_50", "sma_200", "volatility_30d", "rsi_14")}
    assert first == {"sma_50": 10, "sma_200": 30, "volatility_30d": 11, "rsi_14": 14}


@pytest.mark.parametrize("closes,expected", [
    ([float(i) for i in range(1, 21)], None),
    ([5.0] * 20, None),
    ([float(i) for i in range(20, 0, -1)], 0.0),
])
def test_rsi_edge_series(spark, closes, expected):
    last = ind.rsi_column(_series(spark, closes)).orderBy("date").collect()[-1]
    assert last.rsi_14 == expected


def _bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_vendor_prices_latest_load_wins(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 5)
    d = dt.date(2020, 1, 2)
    bars = _bars(
        spark,
        [
            ("MOSS-C", d, 1.0, 1.0, 1.0, 10.0, 9.0, 5.0, 0.0, 0.0, t0),
            ("MOSS-C", d, 1.0, 1.0, 1.0, 11.0, 9.0, 5.0, 0.0, 0.0, t1),
            ("MOSS-C", d, 1.0, 1.0, 1.0, 11.0, 9.0, 5.0, 0.0, 0.0, t1),
            ("FERN", d, None, None, None, None, None, None, None, None, t0),
            ("REED", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, t0),
        ],
    )
    universe = spark.createDataFrame([("MOSS.C", "0000000001"), ("FERN", "0000000002")], "ticker string, cik string")
    rows = pr.vendor_prices(bars, universe).collect()
    assert [(r.ticker, r.close) for r in rows] == [("MOSS.C", 11.0)]
    missing = pr.missing_prices(universe, pr.priced_tickers(bars)).collect()
    assert [(r.ticker, r.reason) for r in missing] == [("FERN", pr.NO_FIRST_SOURCE)]
    dup = pr.duplicate_price_keys(bars).collect()
    assert [(r.vendor_ticker, r.n_rows, r.n_distinct) for r in dup] == [("MOSS-C", 3, 2)]


RESP_SCHEMA = "request_id long, ticker string, status int, requested_at timestamp, body string"


def test_backfill_parse_merge_and_rerun(spark):
    t = dt.datetime(2026, 1, 3)
    # Invented vendor replies: a quota error, a 404, a success that begins with white space, an empty array and a later success.
    responses = spark.createDataFrame(
        [
            (1, "TARN", 429, t, '{"detail":"quota"}'),
            (2, "GONE", 404, t, '{"detail":"not found"}'),
            (3, "TARN", 200, t + dt.timedelta(seconds=5),
             '\n\t[{"date":"2021-09-07T00:00:00.000Z","open":31,"high":32.5,"low":30.25,"close":31.75,"adjClose":30.5,"volume":420,"divCash":0}]'),
            (4, "EMPTY", 200, t, "[]"),
            (5, "BF-B", 200, t, '[{"date":"bad","close":1.0},{"date":"2023-01-03T00:00:00.000Z","close":null}]'),
        ],
        RESP_SCHEMA,
    )
    bars = pr.backfill_bars(responses)
    got = sorted(((r.request_id, r.ticker, r.date, r.close, r.adj_close) for r in bars.collect()), key=str)
    assert got == sorted(
        [
            (3, "TARN", dt.date(2021, 9, 7), 31.75, 30.5),
            (5, "BF.B", None, 1.0, None),
            (5, "BF.B", dt.date(2023, 1, 3), None, None),
        ],
        key=str,
    )
    existing = spark.createDataFrame(
        [(dt.date(2023, 1, 2), "QUIL", 1.0, 1.0, 1.0, 12.0, 12.0, 1.0, 0.0, 0.0),
         (dt.date(2023, 1, 2), "VELD", 1.0, 1.0, 1.0, 44.0, 44.0, 1.0, 0.0, 0.0)],
        PRICE_SCHEMA,
    )
    missing = spark.createDataFrame(
        [("TARN", "1", "r"), ("GONE", "2", "r"), ("EMPTY", "3", "r"), ("BF.B", "4", "r")],
        "ticker string, cik string, reason string",
    )
    pending = pr.pending_backfill(missing, existing)
    merged = pr.price_backfill(existing, pending, bars, responses)
    rows = sorted(((r.ticker, r.date, r.close, r.stock_splits) for r in merged.collect()), key=str)
    assert rows == [
        ("BF.B", dt.date(2023, 1, 3), None, None),
        ("QUIL", dt.date(2023, 1, 2), 12.0, 0.0),
        ("TARN", dt.date(2021, 9, 7), 31.75, None),
        ("VELD", dt.date(2023, 1, 2), 44.0, 0.0),
    ]
    fails = sorted(r.ticker for r in pr.backfill_failures(pending, bars).collect())
    assert fails == ["EMPTY", "GONE"]
    again = pr.price_backfill(merged, pr.pending_backfill(missing, merged), bars, responses)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_price_features_do_not_depend_on_partitioning(spark):
    rng = random.Random(11)
    frames = []
    for t in ("A", "B", "C"):
        frames.append(pd.DataFrame({"c": [rng.uniform(50, 60) for _ in range(240)], "t": t}))
    rows = []
    for f in frames:
        for i, c in enumerate(f["c"]):
            rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=i), f["t"][0], c, c, c, c, c, 1.0, 0.0, 0.0))
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    one = ind.price_features(df.repartition(1)).orderBy("ticker", "date").collect()
    many = ind.price_features(df.repartition(7, "date")).orderBy("ticker", "date").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many]


def test_moving_averages_sum_no_frame_row_by_row(spark):
    df = _series(spark, [float(k % 17) if k % 5 else None for k in range(300)])
    found = ind.moving_average_columns(df, ((3, 2), (64, 1), (200, 30)))
    assert found.columns == df.columns + ["sma_3", "sma_64", "sma_200"]
    # A frame of many rows would be summed anew for each row.
    assert "avg(" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.orderBy("date").collect()
    closes = [r.close for r in rows]
    for n, least in ((3, 2), (64, 1), (200, 30)):
        for k, r in enumerate(rows):
            values = [c for c in closes[max(0, k - n + 1) : k + 1] if c is not None]
            assert r[f"sma_{n}"] == (pytest.approx(sum(values) / len(values), rel=1e-13) if len(values) >= least else None)
