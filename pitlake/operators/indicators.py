"""Split factors and technical indicators over each ticker's daily bars.

All frames count rows, not days.  Every indicator is computed over one window
ordering, *date descending* per ticker: "previous rows" become the following
rows of that ordering, and the product of all later split ratios becomes a
running product that ends just before the current row.  One sort then serves
every column (a frame ending at ``unboundedFollowing`` would be re-aggregated
for every row).  A ticker has at most one bar per trading day, so a window
partition stays a few thousand rows however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _desc():
    """Each ticker's bars, newest first."""
    return Window.partitionBy("ticker").orderBy(F.col("date").desc())


def _back(n: int):
    """Current row and the ``n - 1`` rows before it in date order."""
    return _desc().rowsBetween(0, n - 1)


def _roll(agg, c: str, n: int, min_periods: int) -> F.Column:
    frame = _back(n)
    return F.when(F.count(F.col(c)).over(frame) >= min_periods, agg(F.col(c)).over(frame))


def split_columns(prices: DataFrame) -> DataFrame:
    """Adds ``split_multiplier``, ``split_shifted`` and ``cum_split_factor``.

    A missing or zero split counts as a multiplier of 1.  ``split_shifted`` is
    the next row's multiplier (1 on the last row); ``cum_split_factor`` is the
    product of multipliers strictly after the row (1 on the last row).
    """
    m = F.when(F.coalesce(F.col("stock_splits"), F.lit(0.0)) != 0, F.col("stock_splits")).otherwise(F.lit(1.0))
    with_m = prices.withColumn("split_multiplier", m)
    later = _desc().rowsBetween(Window.unboundedPreceding, -1)
    return with_m.withColumn("split_shifted", F.lag("split_multiplier", 1, 1.0).over(_desc())).withColumn(
        "cum_split_factor", F.coalesce(F.product("split_multiplier").over(later), F.lit(1.0))
    )


def split_events(split_rows: DataFrame) -> DataFrame:
    """Each split day of the price table with what it does to the adjustment.

    Input: the output of :func:`split_columns`.  ``split_ratio`` is the day's
    multiplier; ``later_factor`` is the product of splits after that day (the
    row's ``cum_split_factor``) and ``factor_before`` = ``split_ratio *
    later_factor`` is what every earlier row of the ticker is adjusted by.
    """
    return split_rows.where(F.col("split_multiplier") != 1.0).select(
        "ticker",
        "date",
        F.col("split_multiplier").alias("split_ratio"),
        F.col("cum_split_factor").alias("later_factor"),
        (F.col("split_multiplier") * F.col("cum_split_factor")).alias("factor_before"),
    )


def _simple_return(c: str) -> F.Column:
    prev = F.lead(F.col(c)).over(_desc())
    return F.try_divide(F.col(c), F.when(prev != 0, prev)) - 1


def return_columns(prices: DataFrame) -> DataFrame:
    """Adds ``ret_close`` and ``ret_adj_close``: value over the previous row's value, minus 1."""
    return prices.withColumn("ret_close", _simple_return("close")).withColumn(
        "ret_adj_close", _simple_return("adj_close")
    )


def moving_average_columns(prices: DataFrame, windows=((50, 10), (200, 30))) -> DataFrame:
    """Adds ``sma_{n}``: mean close over ``n`` rows once ``min_periods`` closes are present.

    A frame of 200 rows would be summed anew for every row. Instead sums of 1, 2, 4 ... rows are made, each from two
    of half its length, and a frame is put together from a few of these. Nothing is subtracted, so no digits are lost.
    """
    run = {"_sum": F.coalesce("close", F.lit(0.0)), "_n": F.col("close").isNotNull().cast("int")}
    frames = {f"{c}_{n}": F.lit(0).cast("double" if c == "_sum" else "int") for c in run for n, _ in windows}
    out, length, done = prices.withColumns(run | frames), 1, dict.fromkeys([n for n, _ in windows], 0)
    after = lambda c, rows: F.lead(c, rows, 0).over(_desc()) if rows else F.col(c)
    while length <= max(done):
        step = {f"{c}_{n}": F.col(f"{c}_{n}") + after(c, done[n]) for c in run for n in done if n & length}
        done = {n: rows + (n & length) for n, rows in done.items()}
        out, length = out.withColumns(step | {c: F.col(c) + after(c, length) for c in run}), 2 * length
    means = {f"sma_{n}": F.when(F.col(f"_n_{n}") >= min_periods, F.try_divide(f"_sum_{n}", f"_n_{n}")) for n, min_periods in windows}
    return out.withColumns(means).drop(*run, *frames)


def volatility_column(prices: DataFrame, n: int = 30, min_periods: int = 10) -> DataFrame:
    """Adds ``volatility_30d``: sample deviation of close returns over ``n`` rows (not annualised)."""
    ret = _simple_return("close")
    return prices.withColumn("_ret", ret).withColumn(
        "volatility_30d", _roll(F.stddev_samp, "_ret", n, min_periods)
    ).drop("_ret")


def rsi_column(prices: DataFrame, n: int = 14) -> DataFrame:
    """Adds ``rsi_14`` with simple means of gains and losses over ``n`` rows.

    The first row and rows next to a NULL close count as no change.  A window
    without losses gives NULL.
    """
    change = F.coalesce(F.col("close") - F.lead(F.col("close")).over(_desc()), F.lit(0.0))
    frame = _back(n)
    with_change = prices.withColumn("_chg", change)
    gain = F.avg(F.greatest(F.col("_chg"), F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-F.col("_chg"), F.lit(0.0))).over(frame)
    rs = F.try_divide(gain, F.when(loss != 0, loss))
    rsi = F.when(F.count(F.lit(1)).over(frame) >= n, 100 - F.try_divide(F.lit(100.0), 1 + rs))
    return with_change.withColumn("rsi_14", rsi).drop("_chg")


def price_features(prices: DataFrame) -> DataFrame:
    """Bars plus split factors and the four indicators, over each ticker's full history."""
    out = split_columns(prices)
    out = moving_average_columns(out)
    out = volatility_column(out)
    return rsi_column(out)
