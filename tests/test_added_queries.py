"""Split events, stale fundamentals and the one-day member list."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pitlake.operators import indicators as ind
from pitlake.operators import quality as qa
from pitlake.plans import queries as q

BAR_SCHEMA = (
    "date date, ticker string, open double, high double, low double, close double, adj_close double, "
    "volume double, dividends double, stock_splits double"
)


def _bars(spark, rows):
    return spark.createDataFrame(
        [(d, t, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, s) for d, t, s in rows], BAR_SCHEMA
    )


def test_split_events_match_brute_force(spark):
    day = dt.date(2020, 1, 1)
    # Made-up bars: two splits for A, a NULL and a zero split, one ticker without splits.
    splits = {"A": [0.0, None, 2.0, 0.0, 0.0, 3.0, 0.0], "B": [0.0, 0.0, 0.0], "C": [4.0]}
    rows = [(day + dt.timedelta(days=i), t, s) for t, xs in splits.items() for i, s in enumerate(xs)]
    got = {
        (r["ticker"], r["date"]): (r["split_ratio"], r["later_factor"], r["factor_before"])
        for r in ind.split_events(ind.split_columns(_bars(spark, rows))).collect()
    }
    expected = {}
    for t, xs in splits.items():
        mult = [s if s else 1.0 for s in xs]
        for i, m in enumerate(mult):
            if m != 1.0:
                later = 1.0
                for x in mult[i + 1:]:
                    later *= x
                expected[(t, day + dt.timedelta(days=i))] = (m, later, m * later)
    assert got == expected


def test_stale_fundamentals_threshold(spark):
    day = dt.date(2021, 6, 30)
    rows = [
        ("A", day, day),
        ("B", day, day - dt.timedelta(days=120)),
        ("C", day, day - dt.timedelta(days=121)),
        ("D", day, None),
    ]
    df = spark.createDataFrame(
        [(t, d, f, f) for t, d, f in rows], "ticker string, date date, filing_date date, period_end date"
    )
    got = [(r["ticker"], r["age_days"]) for r in qa.stale_fundamentals(df, 120).collect()]
    assert got == [("C", 121)]


def test_stale_fundamentals_on_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    features = q.daily_features(spark, data_dir).select("ticker", "date", "filing_date").toPandas()
    ages = (features["date"] - features["filing_date"]).apply(lambda x: x.days if x == x else None)
    expected = int((ages > 90).sum())
    assert q.stale_fundamentals(spark, data_dir, max_age_days=90).count() == expected


def test_membership_on_equals_daily_membership(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        daily = q.daily_membership(spark, data_dir)
        changes = [r["date"] for r in q.changes_from_pages(spark, data_dir).select("date").distinct().collect()]
        days = [dt.date(2015, 1, 1), dt.date(2019, 7, 15), dt.date(2025, 12, 31)] + changes[:3]
        for day in days:
            got = sorted(tuple(r) for r in q.membership_on(spark, data_dir, day).collect())
            want = sorted(tuple(r) for r in daily.where(F.col("date") == F.lit(day)).select("date", "ticker", "cik").collect())
            assert got == want, (folder, day)
