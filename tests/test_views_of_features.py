"""Member rows, one ticker's history, the repeatable sample and approximate filer counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitlake.operators import analytics as an
from pitlake.operators import features as ft
from pitlake.operators import filings as fl
from pitlake.plans.datasets import Datasets


@pytest.fixture(scope="module")
def built(spark, odd):
    d = Datasets(spark, odd)
    return d, d.features.checkpoint(eager=True), d.membership.checkpoint(eager=True)


def test_member_features_keep_member_days_only(built):
    _, features, membership = built
    members = {(r["date"], r["ticker"]) for r in membership.select("date", "ticker").collect()}
    keys = [(r["date"], r["ticker"]) for r in features.select("date", "ticker").collect()]
    got = ft.member_features(features, membership)
    assert got.columns == features.columns
    assert sorted((r["date"], r["ticker"]) for r in got.select("date", "ticker").collect()) == sorted(
        k for k in keys if k in members
    )


def test_ticker_history(built):
    _, features, _ = built
    since = dt.date(2020, 1, 1)
    for ticker in [r["ticker"] for r in features.select("ticker").distinct().collect()][:3]:
        want = sorted(
            (r["date"], r["close"])
            for r in features.where((F.col("ticker") == ticker) & (F.col("date") >= F.lit(since))).collect()
            if r["pe_ratio"] is not None
        )
        got = sorted((r["date"], r["close"]) for r in an.ticker_history(features, ticker, since).collect())
        assert got == want


def test_sample_is_repeatable_and_bounded(built, spark):
    _, features, _ = built
    a = [tuple(r) for r in an.sample_preview(features, 20, seed=7).collect()]
    b = [tuple(r) for r in an.sample_preview(features.repartition(5), 20, seed=7).collect()]
    assert len(a) == 20 and sorted(a, key=repr) == sorted(b, key=repr)
    keys = {(r["ticker"], r["date"]) for r in features.select("ticker", "date").collect()}
    assert all((row[1], row[0]) in keys for row in a)
    assert an.sample_preview(features.limit(3), 20).count() == 3


def test_approx_filers_within_five_percent(built):
    d = built[0]
    filings = d.filtered_filings
    exact = {r["year"]: (r["n"], r["f"]) for r in filings.groupBy(F.year("filed").alias("year")).agg(
        F.countDistinct("cik").alias("n"), F.count(F.lit(1)).alias("f")).collect()}
    got = {r["year"]: (r["n_filers"], r["n_facts"]) for r in fl.approx_distinct_filers(filings).collect()}
    assert set(got) == set(exact)
    for year, (n, f) in exact.items():
        assert got[year][1] == f
        assert abs(got[year][0] - n) <= 0.05 * n, (year, got[year], n)
