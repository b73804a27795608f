"""Analyses and checks of the feature table against plain pandas over the same rows."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from pitlake.operators import analytics as an
from pitlake.operators import quality as qa
from pitlake.plans import queries as q


@pytest.fixture(scope="module")
def features(spark, odd):
    return q.daily_features(spark, odd).checkpoint(eager=True)


@pytest.fixture(scope="module")
def valid_pd(features):
    return an.valid_feature_rows(features).toPandas()


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r))
    return out


def _same(got, want):
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=repr), sorted(want, key=repr)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)


def test_valid_rows_need_positive_cap_and_close(features, valid_pd):
    full = features.select("market_cap", "close").toPandas()
    assert len(valid_pd) == int(((full["market_cap"] > 0) & (full["close"] > 0)).sum())


def test_price_spikes(features, valid_pd):
    want = []
    for ticker, g in valid_pd.sort_values("date").groupby("ticker"):
        prev = None
        for d, x in zip(g["date"], g["adj_close"]):
            if prev is not None and not pd.isna(prev) and not pd.isna(x) and prev != 0:
                ret = x / prev - 1
                if abs(ret) > 0.6:
                    want.append((ticker, d, x, ret))
            prev = x
    got = _rows(qa.price_spikes(an.valid_feature_rows(features)), ["ticker", "date", "adj_close", "ret"])
    assert want, "the odd tables hold spikes"
    _same(got, want)


def test_rebased_prices_and_sector_performance(features, valid_pd):
    valid = an.valid_feature_rows(features)
    want = []
    levels = {}
    for ticker, g in valid_pd.sort_values("date").groupby("ticker"):
        present = g["adj_close"].dropna()
        base = present.iloc[0] if len(present) else None
        for d, x, s in zip(g["date"], g["adj_close"], g["gics_sector"]):
            lv = None if (base is None or base == 0 or pd.isna(x)) else 100.0 * x / base
            want.append((ticker, d, lv))
            if lv is not None and s is not None:
                levels.setdefault((d, s), []).append(lv)
    rebased = an.rebased_prices(valid)
    _same(_rows(rebased, ["ticker", "date", "level"]), want)
    got = _rows(an.sector_performance(valid), ["date", "gics_sector", "level"])
    _same(got, [(d, s, sum(v) / len(v)) for (d, s), v in levels.items()])


def test_snapshot_sector_totals_and_top_ten(features, valid_pd):
    valid = an.valid_feature_rows(features)
    last = valid_pd["date"].max()
    snap = valid_pd[valid_pd["date"] == last]
    got_snap = _rows(an.latest_snapshot(valid), ["ticker", "market_cap"])
    _same(got_snap, list(zip(snap["ticker"], snap["market_cap"])))
    sectors = {}
    for s, m in zip(snap["gics_sector"], snap["market_cap"]):
        tot, n = sectors.get(s, (0.0, 0))
        sectors[s] = (tot + m, n + 1)
    got = _rows(an.sector_market_cap(an.latest_snapshot(valid)), ["gics_sector", "market_cap", "n_companies"])
    _same(got, [(s, t, n) for s, (t, n) in sectors.items()])
    ranked = sorted(zip(snap["market_cap"], snap["ticker"]), key=lambda p: (-p[0], p[1]))[:10]
    top = [tuple(r) for r in an.top_market_cap(an.latest_snapshot(valid)).select("rank", "ticker").collect()]
    assert sorted(top) == [(i + 1, t) for i, (_, t) in enumerate(ranked)]


def test_missing_report_and_profile(features):
    pdf = features.toPandas()
    got = {(r["category"], r["column"]): r["pct_missing"] for r in qa.missing_report(features).collect()}
    for category, cols in qa.MISSING_GROUPS:
        for c in cols:
            assert math.isclose(got[(category, c)], 100.0 * pdf[c].isna().sum() / len(pdf), abs_tol=1e-9)
    prof = an.column_profile(features).orderBy("position").collect()
    assert [r["column"] for r in prof] == list(pdf.columns)
    assert all(r["n_rows"] == len(pdf) for r in prof)
    assert [r["n_non_null"] for r in prof] == [int(pdf[c].notna().sum()) for c in pdf.columns]


def test_lookahead_and_range_checks(features, valid_pd):
    valid = an.valid_feature_rows(features)
    full = features.where(an.is_valid_row()).select("date", "filing_date").toPandas()
    assert qa.lookahead_rows(features.where(an.is_valid_row())).count() == int((full["date"] < full["filing_date"]).sum())
    got = {r["rule"]: r["n"] for r in qa.range_violations(valid).collect()}
    rsi = valid_pd["rsi_14"]
    assert got["rsi_14 outside [0, 100]"] == int(((rsi < 0) | (rsi > 100)).sum())
    assert got["volatility_30d negative"] == int((valid_pd["volatility_30d"] < 0).sum())
