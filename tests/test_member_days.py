"""Rows of member days, found without sending every member day to each machine."""

from __future__ import annotations

import datetime as dt

import pytest

from pitlake.operators import analytics as an
from pitlake.operators import backtests as bt
from pitlake.operators import features as ft
from pitlake.operators import membership as mb
from pitlake.operators.training_panel import training_panel

D = dt.date


@pytest.fixture(scope="module")
def membership(spark):
    spans = spark.sql("select * from values ('A', date'2015-01-01', date'2019-03-04'), ('A', date'2019-03-05', date'2020-06-01'), ('B', date'2020-01-02', date'2025-12-31') as t(ticker, valid_from, valid_to)")
    return mb.daily_membership(spans, spark.sql("select 'A' as ticker, '0000000001' as cik"))


@pytest.fixture(scope="module")
def rows(spark):
    """A row per ticker and day, with a column for each thing that is asked for."""
    days = "select explode(sequence(date'2020-01-01', date'2020-08-31')) as date"
    values = "2.0D as close, 2.0D as adj_close, 0.5D as ret_close, 1.0D as value"
    return spark.sql(f"select ticker, date, {values} from ({days}) cross join values ('A'), ('B'), ('C') as t(ticker)").checkpoint()


def broadcast_days(df) -> bool:
    """Whether the plan broadcasts a table of single member days."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for k, line in enumerate(lines):
        if "BroadcastExchange" in line:
            for below in lines[k + 1 :]:
                if depth(below) <= depth(line) or "Aggregate" in below:
                    break
                if "valid_from" in below and "explode(sequence(" in below:
                    return True
    return False


def test_member_days_with_gaps_repeats_and_nulls(spark):
    days = [(D(2020, 1, k), "A") for k in (1, 2, 2, 3, 7, 8)] + [(D(2020, 1, 5), "B"), (None, "A"), (D(2020, 1, 4), None)]
    members = spark.createDataFrame(days, "date date, ticker string")
    every = [(t, D(2020, 1, k)) for t in ("A", "B", "C", None) for k in range(1, 11)] + [("A", None), ("A", D(2020, 1, 2))]
    found = mb.on_member_days(spark.createDataFrame(every, "ticker string, date date"), members)
    assert found.columns == ["ticker", "date"]
    assert sorted(map(tuple, found.collect())) == sorted((t, d) for t, d in every if t and d and (d, t) in days)


def test_index_sends_no_member_days(rows, membership):
    index = an.equal_weight_index(membership, rows)
    assert not broadcast_days(index)
    assert {r.date: r.n for r in index.collect()} == {D(2020, 1, 1) + dt.timedelta(k): 1 if k == 0 or k > 152 else 2 for k in range(244)}


def test_member_features_send_no_member_days(rows, membership):
    found = ft.member_features(rows, membership)
    assert not broadcast_days(found)
    assert found.count() == 153 + 243


def test_backtest_sends_no_member_days(rows, membership):
    found = bt.factor_backtest(rows, membership, ["value"], 1)
    assert not broadcast_days(found)
    assert sorted((r.formed_on, r.n) for r in found.collect()) == [(d, 2 if d < D(2020, 6, 2) else 1) for d in (D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 30), D(2020, 5, 31), D(2020, 6, 30), D(2020, 7, 31))]


def test_training_panel_sends_no_member_days(rows, membership):
    found = training_panel(rows, membership, 21, D(2020, 5, 1), ["value"])
    assert not broadcast_days(found)
    # B is a member from its second day on; its last 21 days have no later price.
    assert {(r.ticker, r["count"]) for r in found.groupBy("ticker").count().collect()} == {("A", 132), ("B", 201)}


def test_exit_study_sends_no_member_days(spark, rows, membership):
    events = spark.sql("select date'2020-06-02' as date, 'A' as removed_ticker, 'merger' as event_type")
    found = bt.exit_event_study(events, rows, an.equal_weight_index(membership, rows))
    assert not broadcast_days(found)
    assert {(r.day, r.n, r.mean_abnormal) for r in found.collect()} == {(k, 1, 0.0) for k in range(-20, 21)}
