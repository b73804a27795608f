"""Id crosswalk, membership replay and event labels."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pitlake.functions.columns import classify_reason, from_vendor_symbol, pad_id, to_vendor_symbol
from pitlake.operators import events as ev
from pitlake.operators import identifiers as ids
from pitlake.operators import membership as mb

CONS_SCHEMA = (
    "page_id long, row_no int, ticker string, company_name string, gics_sector string, "
    "gics_sub_industry string, date_added date, cik string"
)
CHANGE_SCHEMA = (
    "page_id long, row_no int, date date, added_ticker string, added_company_name string, "
    "removed_ticker string, removed_company_name string, change_reason string"
)


def _cons(spark, rows):
    return spark.createDataFrame(
        [(1, i, t, n, None, None, None, c) for i, (t, n, c) in enumerate(rows)], CONS_SCHEMA
    )


def _changes(spark, rows):
    return spark.createDataFrame([(2, i, *r) for i, r in enumerate(rows)], CHANGE_SCHEMA)


def test_crosswalk_sources_and_padding(spark):
    # Invented companies: two members (one listed twice), one former member in the registry twice, one only in the fallback list.
    cons = _cons(spark, [("QUIL", "Quillfeather", "7700011"), ("VELD", "Veldt Rail", "7700012"), ("QUIL", "Second listing", "5")])
    d = dt.date(2018, 11, 5)
    gone = [("OXBO", "Oxbow Mills"), ("TARN", "Tarn Optics"), ("QUIL", "Q")]
    changes = _changes(spark, [(d, None, None, ticker, name, "x") for ticker, name in gone])
    registry = spark.createDataFrame(
        [("0", 7700090, "TARN", "TARN OPTICS PLC"), ("1", 7700080, "TARN", "Tarnish"), ("2", 7700011, "QUIL", "QUILL")],
        "entry_key string, cik_str long, ticker string, title string",
    )
    fallback = spark.createDataFrame(
        [("TARN", "0000000009", "unused", "x", []), ("OXBO", "0007700033", "Oxbow Mills Ltd  ", "private", [])],
        "ticker string, cik string, company_name string, status string, sources array<string>",
    )
    found = {r.ticker: (r.cik, r.company_name, r.source) for r in ids.id_crosswalk(cons, changes, registry, fallback).collect()}
    assert found == {
        "QUIL": ("0007700011", "Quillfeather", "page"),
        "VELD": ("0007700012", "Veldt Rail", "page"),
        "TARN": ("0007700080", "Tarnish", "registry"),
        "OXBO": ("0007700033", "Oxbow Mills", "fallback"),
    }
    unresolved = ids.unresolved_ids(ids.id_crosswalk(cons, changes, registry, fallback.limit(0))).collect()
    assert [(r.ticker, r.cik) for r in unresolved] == [("OXBO", None)]


def test_pad_and_symbols(spark):
    # Invented ids and tickers: a short id, one longer than the width, one that already has zeros.
    rows = [("7700011", "MOSS.C"), ("770001100224", None), ("0042", "KELP-Z"), (None, "")]
    df = spark.createDataFrame(rows, "c string, t string")
    found = df.select(pad_id("c"), to_vendor_symbol("t"), from_vendor_symbol(to_vendor_symbol("t"))).collect()
    assert [tuple(r) for r in found] == [("0007700011", "MOSS-C", "MOSS.C"), ("770001100224", "", ""), ("0000000042", "KELP-Z", "KELP.Z"), (None, "", "")]


def _naive_membership(current, changes, start, end):
    """Day-by-day backward replay, the definition of membership."""
    members = set(current)
    by_date = {}
    for seq, (d, added, removed) in enumerate(changes):
        by_date.setdefault(d, []).append((seq, added, removed))
    out = set()
    day = end
    while day >= start:
        for t in members:
            out.add((day, t))
        for _, added, removed in sorted(by_date.get(day, [])):
            if added is not None:
                members.discard(added)
            if removed is not None:
                members.add(removed)
        day -= dt.timedelta(days=1)
    return out


def test_membership_matches_naive_replay(spark):
    start, end = dt.date(2023, 1, 1), dt.date(2023, 3, 31)
    rng = random.Random(7)
    tickers = [f"T{i}" for i in range(8)]
    changes = []
    for _ in range(40):
        d = start + dt.timedelta(days=rng.randrange(0, 90))
        a = rng.choice(tickers + [None])
        r = rng.choice(tickers + [None])
        changes.append((d, a, r))
    changes.append((start, "T1", "T2"))
    changes.append((end, "T3", "T3"))
    current = ["T0", "T1", "T3", "T5"]
    cons = _cons(spark, [(t, t, None) for t in current])
    ch = spark.createDataFrame(
        [(2, i, d, a, None, r, None, "x") for i, (d, a, r) in enumerate(changes)], CHANGE_SCHEMA
    )
    spans = mb.membership_spans(cons.select("ticker"), ch, start, end)
    got = {(r.date, r.ticker) for r in mb.daily_membership(spans, spark.createDataFrame([], "ticker string, cik string")).collect()}
    assert got == _naive_membership(current, changes, start, end)
    runs = mb.membership_intervals(spans).collect()
    days = {(r.ticker, r.valid_from + dt.timedelta(days=k)) for r in runs for k in range(r.n_days)}
    assert days == {(t, d) for d, t in got}


def test_one_change_and_counts(spark):
    # Invented: TARN replaces OXBO on the third of five days; KELP stays throughout; the calendar runs a day longer.
    start, end = dt.date(2019, 6, 10), dt.date(2019, 6, 14)
    members = spark.createDataFrame([("KELP",), ("TARN",)], "ticker string")
    changes = _changes(spark, [(dt.date(2019, 6, 12), "TARN", None, "OXBO", None, "x")])
    crosswalk = spark.createDataFrame([("KELP", "0007700001"), ("TARN", "0007700002"), ("OXBO", "0007700003")], "ticker string, cik string")
    daily = mb.daily_membership(mb.membership_spans(members, changes, start, end), crosswalk)
    days = {}
    for row in daily.collect():
        days.setdefault(row.date.day, set()).add((row.ticker, row.cik[-1]))
    kelp, tarn, oxbo = ("KELP", "1"), ("TARN", "2"), ("OXBO", "3")
    assert days == {10: {kelp, oxbo}, 11: {kelp, oxbo}, 12: {kelp, tarn}, 13: {kelp, tarn}, 14: {kelp, tarn}}
    counts = mb.daily_member_counts(daily, mb.span_calendar(spark, start, dt.date(2019, 6, 15)))
    assert sorted((r.date.day, r.n_members) for r in counts.collect()) == [(10, 2), (11, 2), (12, 2), (13, 2), (14, 2), (15, 0)]


def test_reason_labels(spark):
    # Invented reasons. Rules go by order: a buyer counts before a failure.
    cases = {
        "Tarn bought after being ACQUIRED in cash": "ACQUISITION", "all-share merger of equals": "ACQUISITION", "Veldt was taken over by its lender": "ACQUISITION",
        "assets purchased out of bankruptcy": "ACQUISITION", "fell below the market capitalization floor": "MARKET_CAP", "Kelp was spun off to holders": "SPIN_OFF",
        "creditors liquidated the firm": "BANKRUPTCY", "moved its seat abroad": "OTHER", "": "OTHER", None: "OTHER",
    }
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    assert {r.r: r.e for r in df.select("r", classify_reason("r").alias("e")).collect()} == cases


def test_event_ledger(spark):
    # Invented changes: two exits on one day, one repeated row, and rows that lack a ticker, a reason or a date.
    autumn, spring = dt.date(2017, 9, 18), dt.date(2018, 4, 9)
    rows = [
        (autumn, "KELP", "Kelp", "OXBO", "Oxbow Mills", "Oxbow was acquired by Veldt"), (autumn, None, None, "TARN", "Tarn Optics", "rank by market capitalization"),
        (spring, "VELD", "Veldt", "QUIL", "Quillfeather", "moved abroad"), (spring, "VELD", "Veldt", "QUIL", "Quillfeather", "moved abroad"),
        (spring, "MOSS", "Moss", None, None, "joined"), (spring, None, None, "FERN", "Fern", None), (None, None, None, "REED", "Reed", "merger"),
    ]
    events = ev.corporate_events(_changes(spark, rows))
    found = sorted((r.date, r.removed_ticker, r.added_ticker, r.event_type) for r in events.fillna("-", ["added_ticker"]).collect())
    assert found == [(autumn, "OXBO", "KELP", "ACQUISITION"), (autumn, "TARN", "-", "MARKET_CAP"), *[(spring, "QUIL", "VELD", "OTHER")] * 2]
    assert {r.event_type: r.n for r in ev.event_type_counts(events).collect()} == {"ACQUISITION": 1, "MARKET_CAP": 1, "OTHER": 2}
    assert {(r[0], r[1]): r[2] for r in ev.yearly_turnover(events).collect()} == {(2017, "ACQUISITION"): 1, (2017, "MARKET_CAP"): 1, (2018, "OTHER"): 2}
    assert ev.corporate_events(_changes(spark, rows).limit(0)).columns == ev.EVENT_COLUMNS
