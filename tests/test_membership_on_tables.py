"""Membership runs, daily counts and exit tallies against plain Python over the daily rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from pitlake.operators import events as ev
from pitlake.operators import membership as mb
from pitlake.plans.datasets import Datasets


@pytest.fixture(scope="module")
def built(spark, odd):
    d = Datasets(spark, odd)
    daily = d.membership.checkpoint(eager=True)
    return d, daily, [(r["date"], r["ticker"], r["cik"]) for r in daily.collect()]


def test_intervals_are_maximal_runs_of_member_days(built):
    d, _, rows = built
    days_by_ticker = {}
    for day, ticker, _ in rows:
        days_by_ticker.setdefault(ticker, set()).add(day)
    want = []
    for ticker, days in days_by_ticker.items():
        ordered = sorted(days)
        start = prev = ordered[0]
        for day in ordered[1:]:
            if day != prev + dt.timedelta(days=1):
                want.append((ticker, start, prev, (prev - start).days + 1))
                start = day
            prev = day
        want.append((ticker, start, prev, (prev - start).days + 1))
    got = [tuple(r) for r in mb.membership_intervals(d.spans).collect()]
    assert sorted(got) == sorted(want)


def test_counts_cover_every_calendar_day(spark, built):
    d, daily, rows = built
    per_day = Counter(day for day, _, _ in rows)
    no_id = Counter(day for day, _, cik in rows if cik is None)
    got = {r["date"]: (r["n_members"], r["n_without_id"]) for r in mb.daily_member_counts(daily, mb.span_calendar(spark, d.start, d.end)).collect()}
    n_days = (d.end - d.start).days + 1
    assert len(got) == n_days
    for i in range(n_days):
        day = d.start + dt.timedelta(days=i)
        assert got[day] == (per_day.get(day, 0), no_id.get(day, 0)), day


def test_exit_tallies(built):
    d = built[0]
    events = [(r["date"], r["event_type"]) for r in d.corporate_events.collect()]
    assert {tuple(r) for r in ev.event_type_counts(d.corporate_events).collect()} == set(
        Counter(t for _, t in events).items()
    )
    by_year = Counter((day.year, t) for day, t in events)
    assert {(r["year"], r["event_type"], r["n"]) for r in ev.yearly_turnover(d.corporate_events).collect()} == {
        (y, t, n) for (y, t), n in by_year.items()
    }
