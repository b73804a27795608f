"""Daily prices from the first vendor, completed from a second vendor's replies.

Duplicate bars are resolved with one aggregation per ``(ticker, date)`` that
keeps the greatest ``struct(loaded_at, close, ...)``: the latest load wins,
then the greatest close, and the remaining fields make the choice
deterministic.  Spark computes it with a partial (map-side) aggregate, so
repeated keys are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.columns import from_vendor_symbol
from pitlake.schemas import BAR_VALUES, PRICE_COLUMNS

NO_FIRST_SOURCE = "no price data from first source"
NO_SECOND_SOURCE = "no data from second source"

# Fields of one daily bar in the second vendor's JSON replies.
BACKFILL_BAR_SCHEMA = (
    "array<struct<date:string,open:double,high:double,low:double,close:double,volume:double,adjClose:double>>"
)


def _winner(order: list[str], rest: list[str]) -> F.Column:
    return F.max(F.struct(*[F.col(c) for c in order + rest]))


def vendor_prices(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """One bar per ``(ticker, date)`` for tickers of the universe, closes present.

    ``ticker`` is the vendor ticker with dashes turned into dots.  Among bars
    of one key the latest ``loaded_at`` wins, then the greatest close; exact
    repeats collapse.  Bars outside the study span are kept.
    """
    # A semi join ignores repeats on its right side, so the small universe needs no distinct.
    tickers = universe.select("ticker").where(F.col("ticker").isNotNull())
    named = bars.withColumn("ticker", from_vendor_symbol("vendor_ticker")).where(F.col("close").isNotNull())
    kept = named.join(tickers, "ticker", "left_semi")
    rest = [c for c in BAR_VALUES if c != "close"]
    best = kept.groupBy("ticker", "date").agg(_winner(["loaded_at", "close"], rest).alias("b"))
    return best.select("date", "ticker", *[F.col(f"b.{c}").alias(c) for c in BAR_VALUES])


def priced_tickers(bars: DataFrame) -> DataFrame:
    """Tickers (our spelling) with at least one bar that has a close.

    The same ticker set as :func:`vendor_prices` output for universe tickers,
    without resolving duplicate bars.
    """
    return bars.where(F.col("close").isNotNull()).select(from_vendor_symbol("vendor_ticker").alias("ticker")).distinct()


def missing_prices(universe: DataFrame, prices: DataFrame, reason: str = NO_FIRST_SOURCE) -> DataFrame:
    """Universe tickers without a single usable bar (partial gaps are not reported).

    ``prices`` is any table with a ``ticker`` column: the vendor prices or
    just their ticker set.
    """
    have = prices.select("ticker").distinct()
    return (
        universe.where(F.col("ticker").isNotNull())
        .join(have, "ticker", "left_anti")
        .select("ticker", "cik", F.lit(reason).alias("reason"))
    )


def pending_backfill(missing: DataFrame, prices: DataFrame) -> DataFrame:
    """Missing tickers that still have no row in ``prices`` (the table as last written)."""
    have = prices.select("ticker").distinct()
    return missing.join(have, "ticker", "left_anti").select("ticker", "cik")


def backfill_bars(responses: DataFrame) -> DataFrame:
    """Bars from successful replies: one row per element of a JSON array body.

    Other statuses, error objects, empty arrays and unreadable bodies give no
    rows.  Dates keep their first ten characters, read as ``yyyy-MM-dd``.
    """
    ok = responses.where((F.col("status") == 200) & F.col("body").rlike(r"^\s*\["))
    parsed = ok.select(
        "request_id",
        from_vendor_symbol("ticker").alias("ticker"),
        F.explode(F.from_json("body", BACKFILL_BAR_SCHEMA)).alias("bar"),
    )
    return parsed.select(
        "request_id",
        "ticker",
        F.try_to_date(F.substring("bar.date", 1, 10), "yyyy-MM-dd").alias("date"),
        F.col("bar.open").alias("open"),
        F.col("bar.high").alias("high"),
        F.col("bar.low").alias("low"),
        F.col("bar.close").alias("close"),
        F.col("bar.adjClose").alias("adj_close"),
        F.col("bar.volume").alias("volume"),
    )


def backfill_failures(pending: DataFrame, bars: DataFrame, reason: str = NO_SECOND_SOURCE) -> DataFrame:
    """Pending tickers for which the second vendor returned no bar at all."""
    got = bars.select("ticker").distinct()
    return pending.join(got, "ticker", "left_anti").select("ticker", "cik", F.lit(reason).alias("reason"))


def latest_reply_bars(responses: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker, only the bars of its latest successful reply that has bars."""
    with_bars = bars.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    latest = (
        responses.join(with_bars, "request_id", "left_semi")
        .groupBy(from_vendor_symbol("ticker").alias("ticker"))
        .agg(F.max(F.struct("requested_at", "request_id")).alias("r"))
        .select(F.col("r.request_id").alias("request_id"))
    )
    return bars.join(latest, "request_id", "left_semi")


def backfill_rows(pending: DataFrame, bars: DataFrame, responses: DataFrame) -> DataFrame:
    """The second vendor's price rows for pending tickers, one per date.

    They come from each ticker's latest reply with bars; rows without a date
    are dropped, ``dividends`` and ``stock_splits`` are NULL.
    """
    chosen = latest_reply_bars(responses, bars).where(F.col("date").isNotNull())
    fresh = chosen.join(pending.select("ticker"), "ticker", "left_semi")
    rest = ["open", "high", "low", "adj_close", "volume"]
    dedup = fresh.groupBy("ticker", "date").agg(F.max(F.struct("close", *rest)).alias("b"))
    return dedup.select(
        "date",
        "ticker",
        *[F.col(f"b.{c}").alias(c) for c in ["open", "high", "low", "close", "adj_close", "volume"]],
        F.lit(None).cast("double").alias("dividends"),
        F.lit(None).cast("double").alias("stock_splits"),
    )


def price_backfill(
    prices: DataFrame,
    pending: DataFrame,
    bars: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """``prices`` plus the second vendor's bars for tickers still pending.

    Pending tickers have no row in ``prices`` by construction, so existing
    rows always win and the existing table is passed through without a
    shuffle.  Rerunning on the output adds nothing: every filled ticker is no
    longer pending.
    """
    return prices.select(*PRICE_COLUMNS).unionByName(backfill_rows(pending, bars, responses))


def completed_prices(vendor: DataFrame, universe: DataFrame, bars: DataFrame, responses: DataFrame) -> DataFrame:
    """The first vendor's prices, and the second's for tickers of the universe that the first lacks wholly.

    The same rows as :func:`price_backfill` gives for a first run, but the first vendor's bars are read once: whether it
    has a ticker is seen where that ticker's rows meet, in the partitions that the price indicators use next.
    """
    second = backfill_rows(universe.where(F.col("ticker").isNotNull()), bars, responses)
    both = vendor.select(*PRICE_COLUMNS, F.lit(True).alias("first")).unionByName(second.withColumn("first", F.lit(False)))
    has_first = F.max("first").over(Window.partitionBy("ticker"))
    return both.withColumn("has_first", has_first).where(F.col("first") | ~F.col("has_first")).select(*PRICE_COLUMNS)


def duplicate_price_keys(bars: DataFrame) -> DataFrame:
    """Raw ``(vendor_ticker, date)`` keys seen more than once, with distinct-row counts."""
    every = [F.col(c) for c in bars.columns]
    per_row = bars.groupBy(*every).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("vendor_ticker", "date")
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .select("vendor_ticker", "date", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"))
    )


# Reference SQL (DuckDB, raw tables as views) stating what the queries above return.

BACKFILL_BARS_SQL = """
WITH ok AS (
  SELECT request_id, replace(ticker, '-', '.') AS ticker, body
  FROM backfill_responses WHERE status = 200 AND ltrim(body) LIKE '[%'),
e AS (
  SELECT request_id, ticker,
         unnest(from_json(body, '[{"date":"VARCHAR","open":"DOUBLE","high":"DOUBLE","low":"DOUBLE","close":"DOUBLE","volume":"DOUBLE","adjClose":"DOUBLE"}]')) AS b
  FROM ok)
SELECT request_id, ticker, CAST(try_strptime(substr(b.date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
       b.open AS open, b.high AS high, b.low AS low, b.close AS close, b.adjClose AS adj_close, b.volume AS volume
FROM e
"""

DUPLICATE_PRICE_KEYS_SQL = """
WITH per_row AS (
  SELECT vendor_ticker, date, open, high, low, close, adj_close, volume, dividends, stock_splits, loaded_at,
         count(*) AS copies
  FROM price_bars
  GROUP BY vendor_ticker, date, open, high, low, close, adj_close, volume, dividends, stock_splits, loaded_at)
SELECT vendor_ticker, date, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM per_row GROUP BY vendor_ticker, date HAVING sum(copies) > 1
"""

LATEST_BARS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_ticker, date
    ORDER BY loaded_at DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST,
             dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM price_bars)
SELECT vendor_ticker, date, open, high, low, close, adj_close, volume, dividends, stock_splits, loaded_at
FROM r WHERE rn = 1
"""
