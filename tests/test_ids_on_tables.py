"""Former members, the entity universe, vendor spellings and the failure log on dirty tables."""

from __future__ import annotations

import pytest

from pitlake.operators import identifiers as ids
from pitlake.operators import membership as mb
from pitlake.plans.datasets import Datasets


@pytest.fixture(scope="module")
def d(spark, odd):
    return Datasets(spark, odd)


def test_former_members_named_by_earliest_removal(d):
    changes = [r.asDict() for r in d.changes.collect()]
    current = {r["ticker"] for r in d.constituents.collect() if r["ticker"] is not None}
    first = {}
    for c in sorted(changes, key=lambda c: (c["date"], c["page_id"], c["row_no"])):
        t = c["removed_ticker"]
        if t is not None and t not in first:
            first[t] = c["removed_company_name"]
    want = {(t, n) for t, n in first.items() if t not in current}
    assert {tuple(r) for r in ids.former_members(d.changes, d.constituents).collect()} == want


def test_universe_from_daily_membership(d):
    rows = sorted((r["date"], r["ticker"], r["cik"]) for r in d.membership.collect())
    want = {}
    for day, ticker, cik in rows:
        if ticker is None:
            continue
        if ticker not in want:
            want[ticker] = [cik, day, day]
        want[ticker][2] = day
    got = {r["ticker"]: r for r in mb.entity_universe(d.spans, d.crosswalk).collect()}
    assert set(got) == set(want)
    for ticker, (cik, first, last) in want.items():
        r = got[ticker]
        assert (r["cik"], r["first_date"], r["last_date"], r["for_filings"]) == (cik, first, last, cik is not None)


def test_symbol_translation(d):
    for r in ids.symbol_translation(d.crosswalk).collect():
        vendor = (r["ticker"] or "").replace(".", "-")
        assert r["vendor_ticker"] == vendor
        assert r["round_trip"] == vendor.replace("-", ".")
        assert r["changed"] == (r["round_trip"] != r["ticker"])


def test_failure_log_is_one_row_per_ticker_and_reason(d):
    log = [(r["ticker"], r["reason"], r["stage"]) for r in d.failure_log.collect()]
    keys = [(t, why) for t, why, _ in log]
    assert len(keys) == len(set(keys))
    parts = {
        "prices": d.missing_prices,
        "backfill": d.backfill_failures,
        "fundamentals": d.missing_fundamentals,
        "ids": d.unresolved_ids,
    }
    expected = set()
    for stage, part in parts.items():
        for r in part.collect():
            row = r.asDict()
            expected.add((row["ticker"], row.get("reason", "unresolved id")))
    assert set(keys) == expected
    assert {s for _, _, s in log} <= set(parts)
