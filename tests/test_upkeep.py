"""CSV input, the feature refresh and repeated backfill runs."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from pitlake.operators.prices import NO_SECOND_SOURCE
from pitlake.plans import backfill_runs as br
from pitlake.plans import queries as q
from pitlake.sources.tables import read_table

COLUMNS = "ticker string, day date, price double, volume double"


def rows_by_key(df):
    return {(r.ticker, r.date): r for r in df.collect()}


def close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 1e-9 * max(abs(a), abs(b)))


def test_backfill_runs_of_a_table(spark, odd):
    bars = defaultdict(set)
    for r in q.backfill_bars(spark, odd).where("date is not null").collect():
        bars[r.request_id].add(r.date)
    replies = defaultdict(list)
    for r in read_table(spark, odd, "backfill_responses").orderBy("requested_at", "request_id").collect():
        replies[r.ticker.replace("-", ".")].append(r.request_id)
    pending = {r.ticker: r.cik for r in q.pending_backfill(spark, odd).collect()}
    runs, filled, logged, expected = max([1, *(len(replies[t]) for t in pending)]), set(), set(), set()
    for run in range(1, runs + 1):
        for ticker in pending.keys() - filled:
            n = len(bars[replies[ticker][run - 1]]) if len(replies[ticker]) >= run else 0
            expected.add((run, ticker, pending[ticker], "filled" if n else "failed", n, not n and ticker not in logged))
            (filled if n else logged).add(ticker)
    assert expected and {tuple(r) for r in br.backfill_runs(spark, odd).collect()} == expected


def test_backfill_run_can_be_repeated(spark, tmp_path):
    root, prices = str(tmp_path), "date date, ticker string, open double, high double, low double, close double, adj_close double, volume double, dividends double, stock_splits double"
    spark.createDataFrame([(dt.date(2020, 1, 1), "OLD", *[1.0] * 8)], prices).write.parquet(f"{root}/prices/run=0")
    pending = spark.createDataFrame([("OLD", "1"), ("NEW", "2"), ("NONE", None)], "ticker string, cik string")
    body = json.dumps([{"date": "2020-01-02T00:00:00.000Z", "close": 3.5}, {"date": "2020-01-03T00:00:00.000Z", "close": None}])
    replies = spark.createDataFrame([(1, "NEW", 200, dt.datetime(2020, 2, 1), body), (2, "NONE", 429, dt.datetime(2020, 2, 1), "{}")], "request_id long, ticker string, status int, requested_at timestamp, body string")
    for run in (1, 2, 2):
        br.run_backfill(spark, root, run, pending, replies)
    found = spark.read.parquet(*[f"{root}/outcomes/run={k}" for k in (1, 2)]).collect()
    assert {tuple(r) for r in found} == {(1, "NEW", "2", "filled", 2, False), (1, "NONE", None, "failed", 0, True), (2, "NONE", None, "failed", 0, False)}
    log = spark.read.json([f"{root}/log/run=1", f"{root}/log/run=2"]).collect()
    assert [(r.ticker, r.reason) for r in log] == [("NONE", NO_SECOND_SOURCE)]
    with pytest.raises(Exception, match="FAILFAST|MALFORMED"):
        (tmp_path / "log" / "run=1" / "damaged.json").write_text("{\"ticker\": \n")
        br.run_backfill(spark, root, 3, pending, replies)
