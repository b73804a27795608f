"""Upsert streams: restart from the checkpoint and replays leave the result unchanged."""

from __future__ import annotations

import datetime as dt
import tempfile

from pitlake.streaming.upserts import (
    current_bars,
    current_latest_facts,
    load_report,
    merge_batches,
    start_bar_upserts,
    start_fact_upserts,
    stored_rows,
    stream_parquet,
)

BAR_SCHEMA = (
    "vendor_ticker string, date date, open double, high double, low double, close double, adj_close double, "
    "volume double, dividends double, stock_splits double, loaded_at timestamp"
)
FACT_SCHEMA = (
    "cik long, taxonomy string, tag string, unit string, list_pos long, period_start date, period_end date, "
    "value double, accn string, fiscal_year int, fiscal_period string, form string, filed date, frame string"
)


def _bar(t, d, close, loaded):
    return (t, d, 1.0, 1.0, 1.0, close, close, 1.0, 0.0, 0.0, loaded)


def _run_bars(spark, src, table, ckpt, schema):
    start_bar_upserts(stream_parquet(spark, src, schema), table, ckpt).awaitTermination()


def test_bar_upserts_restart_and_replay(spark):
    root = tempfile.mkdtemp(prefix="run-")
    d1, d2 = dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 9)
    first = [_bar("A", d1, 10.0, t0), _bar("A", d2, 11.0, t0), _bar("B", d1, None, t0)]
    second = [_bar("A", d1, 12.0, t1), _bar("A", d2, 9.0, t0), _bar("B", d1, 3.0, t0)]
    schema = spark.createDataFrame([], BAR_SCHEMA).schema
    spark.createDataFrame(first, BAR_SCHEMA).write.parquet(f"{root}/src/a")
    _run_bars(spark, f"{root}/src/*", f"{root}/table", f"{root}/ckpt", schema)
    spark.createDataFrame(second, BAR_SCHEMA).write.parquet(f"{root}/src/b")
    _run_bars(spark, f"{root}/src/*", f"{root}/table", f"{root}/ckpt", schema)
    spark.createDataFrame(first + second, BAR_SCHEMA).write.parquet(f"{root}/src/c")
    _run_bars(spark, f"{root}/src/*", f"{root}/table", f"{root}/ckpt", schema)
    got = {(r.vendor_ticker, r.date): r.close for r in current_bars(spark, f"{root}/table").collect()}
    assert got == {("A", d1): 12.0, ("A", d2): 11.0, ("B", d1): 3.0}


def _fact(cik, tag, unit, pe, form, filed, value, pos):
    return (cik, "us-gaap", tag, unit, pos, None, pe, value, "x", 2020, "FY", form, filed, None)


def test_fact_upserts_follow_unit_preference_seen_so_far(spark):
    root = tempfile.mkdtemp(prefix="run-")
    pe = dt.date(2020, 12, 31)
    schema = spark.createDataFrame([], FACT_SCHEMA).schema
    early = [_fact(1, "Assets", "shares", pe, "10-K", dt.date(2021, 2, 1), 5.0, 0)]
    late = [
        _fact(1, "Assets", "USD", pe, "8-K", dt.date(2021, 3, 1), 7.0, 1),
        _fact(1, "Assets", "USD", pe, "10-K", dt.date(2021, 1, 1), 6.0, 2),
        _fact(1, "Assets", "USD", pe, "10-K", dt.date(2021, 1, 1), 6.0, 2),
    ]
    spark.createDataFrame(early, FACT_SCHEMA).write.parquet(f"{root}/src/a")
    start_fact_upserts(stream_parquet(spark, f"{root}/src/*", schema), f"{root}/t", f"{root}/c").awaitTermination()
    first = [(r.unit, r.value) for r in current_latest_facts(spark, f"{root}/t").collect()]
    assert first == [("shares", 5.0)]
    spark.createDataFrame(late, FACT_SCHEMA).write.parquet(f"{root}/src/b")
    start_fact_upserts(stream_parquet(spark, f"{root}/src/*", schema), f"{root}/t", f"{root}/c").awaitTermination()
    rows = [(r.unit, r.value, r.filed, r.list_pos) for r in current_latest_facts(spark, f"{root}/t").collect()]
    assert rows == [("USD", 6.0, dt.date(2021, 1, 1), 2)]


def test_readers_see_the_same_rows_around_merges(spark, tmp_path):
    root, table = str(tmp_path), tmp_path / "table"
    days, loads = [dt.date(2020, 1, k) for k in (2, 3, 6)], [dt.datetime(2026, 1, k, 12) for k in (1, 1, 5, 9)]
    schema = spark.createDataFrame([], BAR_SCHEMA).schema
    rows = lambda: sorted(map(tuple, current_bars(spark, str(table)).collect()))
    for k, loaded in enumerate(loads):
        arrived = [_bar("A", days[0], 10.0 + k, loaded), _bar("B", days[k % 3], 5.0, loaded)]
        spark.createDataFrame(arrived, BAR_SCHEMA).write.parquet(f"{root}/src/{k}")
        _run_bars(spark, f"{root}/src/*", str(table), f"{root}/ckpt", schema)
        before = rows()
        if k == 1:  # a merge that was stopped midway leaves a folder without its mark
            last = max(int(path.name.split("=")[1]) for path in table.glob("batch=*"))
            (table / f"merged={last}").mkdir()
            assert rows() == before
        if k in (1, 2):
            merge_batches(spark, str(table))
            assert rows() == before and len(list(table.glob("merged=*/_SUCCESS"))) == k
            merge_batches(spark, str(table))
    assert [(r[0], r[1], r[5]) for r in rows()] == [("A", days[0], 13.0), *[("B", d, 5.0) for d in days]]
    report = [tuple(r) for r in load_report(stored_rows(spark, str(table))).orderBy("load_day").collect()]
    assert report == [(dt.date(2026, 1, 1), 3, 0, 3), (dt.date(2026, 1, 5), 1, 1, 4), (dt.date(2026, 1, 9), 0, 2, 4)]


def test_merged_rows_are_read_as_they_are(spark, tmp_path):
    root, day = str(tmp_path), dt.date(2020, 1, 2)
    schema = spark.createDataFrame([], BAR_SCHEMA).schema
    for k in (1, 2):
        spark.createDataFrame([_bar("A", day, float(k), dt.datetime(2026, 1, k))], BAR_SCHEMA).write.parquet(f"{root}/src/{k}")
        _run_bars(spark, f"{root}/src/*", f"{root}/table", f"{root}/ckpt", schema)
    merge_batches(spark, f"{root}/table")
    rows = stored_rows(spark, f"{root}/table")
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [(r.vendor_ticker, r.b.close, sorted(r.days)) for r in rows.collect()] == [("A", 2.0, [dt.date(2026, 1, 1), dt.date(2026, 1, 2)])]
