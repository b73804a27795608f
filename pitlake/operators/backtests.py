"""What the point-in-time tables are for: factor portfolios and returns around index exits, without survivorship bias."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.operators.membership import on_member_days
from pitlake.schemas import SPAN_END
from pitlake.session import materialize

FACTORS = ["pe_ratio", "pb_ratio", "market_cap", "volatility_30d", "rsi_14"]


def ticker_months(features: DataFrame, factors: list[str] = FACTORS) -> DataFrame:
    """Per ticker and calendar month the last row (``date``, ``price`` and factors) and the last price that isn't null, ``month_end_price``."""
    last = F.max(F.struct("date", F.col("adj_close").alias("price"), *factors)).alias("last")
    priced = F.max(F.when(F.col("adj_close").isNotNull(), F.struct("date", "adj_close"))).alias("priced")
    months = features.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(last, priced)
    return months.select("ticker", "month", "last.*", F.col("priced.adj_close").alias("month_end_price"))


def factor_backtest(features: DataFrame, membership: DataFrame, factors: list[str] = FACTORS, groups: int = 5) -> DataFrame:
    """Mean next-month return of index members in groups of ascending factor value.

    Groups are formed on each month's last day in ``features``, except in the last month. A ticker counts if it is a member
    and has the factor and a positive price that day. Its return runs to its last price of the following month; if its prices have ended, it is
    0, so delisted companies stay in. Returns ``factor``, ``formed_on``, ``quintile``, ``n`` and ``ret``.

    The feature table is reduced once, to a row per ticker and month. Ranks run over one day's members.
    """
    months = materialize(ticker_months(features, factors))
    formed = months.groupBy("month").agg(F.max("date").alias("formed_on"))
    last_month = months.agg(F.max("month").alias("last_month"))
    formed = formed.join(F.broadcast(last_month), F.col("month") < F.col("last_month")).select("month", "formed_on")  # a row per month
    following = months.select("ticker", F.add_months("month", -1).alias("month"), F.col("month_end_price").alias("next_price"))

    chosen = months.join(F.broadcast(formed), "month").where((F.col("date") == F.col("formed_on")) & (F.col("price") > 0))
    chosen = on_member_days(chosen, membership).join(following, ["ticker", "month"], "left")
    ret = F.coalesce(F.col("next_price") / F.col("price") - 1, F.lit(0.0)).alias("ret")
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in factors])).alias("f")
    ranked = chosen.select("ticker", "formed_on", ret, values).select("ticker", "formed_on", "ret", "f.*").where("value is not null")
    of_day = Window.partitionBy("factor", "formed_on")
    place = (F.row_number().over(of_day.orderBy("value", "ticker")) - 1) * groups / F.count("*").over(of_day)
    grouped = ranked.withColumn("quintile", (F.floor(place) + 1).cast("int"))
    return grouped.groupBy("factor", "formed_on", "quintile").agg(F.count("*").alias("n"), F.avg("ret").alias("ret"))


def exit_event_study(events: DataFrame, returns: DataFrame, index: DataFrame, days: int = 20, tolerance: int = 7) -> DataFrame:
    """Returns of companies against the index around their exit from it.

    ``events`` has ``date``, ``removed_ticker`` and ``event_type``, ``returns`` ``ticker``, ``date`` and ``ret_close``, ``index`` ``date`` and ``ret``. An
    event's day 0 is the ticker's last price row of the ``tolerance`` days up to the event; events without one are left out. Other days count
    price rows. Returns per ``event_type`` and ``day`` the number ``n`` of abnormal returns, their mean and the sum of
    means so far. All joins are on keys: an event looks up its few possible days, then its numbered rows.
    """
    numbered = materialize(returns.select("ticker", "date", "ret_close", F.row_number().over(Window.partitionBy("ticker").orderBy("date")).alias("row")))
    events = events.select("event_type", F.col("removed_ticker").alias("ticker"), F.col("date").alias("event_date")).distinct()
    possible = events.withColumn("date", F.explode(F.transform(F.sequence(F.lit(0), F.lit(tolerance)), lambda k: F.date_sub("event_date", k))))
    zero = possible.join(numbered, ["ticker", "date"]).groupBy("event_type", "ticker", "event_date").agg(F.max("row").alias("zero"))
    around = zero.withColumn("day", F.explode(F.sequence(F.lit(-days), F.lit(days)))).withColumn("row", F.col("zero") + F.col("day"))
    found = around.join(numbered, ["ticker", "row"]).join(index.select("date", "ret"), "date")
    abnormal = F.col("ret_close") - F.col("ret")
    daily = found.where(abnormal.isNotNull()).groupBy("event_type", "day").agg(F.count("*").alias("n"), F.avg(abnormal).alias("mean_abnormal"))
    so_far = Window.partitionBy("event_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row per day
    return daily.withColumn("cumulative", F.sum("mean_abnormal").over(so_far))


def survivorship_bias(membership: DataFrame, returns: DataFrame, last_day: _dt.date = SPAN_END) -> DataFrame:
    """Per year the return of the equal-weight index and that of the companies that are members on ``last_day``.

    Returns ``year``, ``index_ret``, ``hindsight_ret`` (what a backtest on today's members would show), ``left_days`` (member days of companies
    that have left since) and ``left_priced`` (those with a return). Only days with an index return count. Members and returns meet in one join, and everything is summed per day from it.
    """
    survivors = membership.where(F.col("date") == F.lit(last_day)).select("ticker", F.lit(True).alias("survivor")).distinct()
    members = membership.select("date", "ticker", F.lit(True).alias("member"))
    rows = members.join(returns.select("date", "ticker", "ret_close"), ["date", "ticker"], "full").join(survivors, "ticker", "left")
    left = F.col("member") & F.col("survivor").isNull()
    daily = rows.groupBy("date").agg(
        F.avg(F.when(F.col("member"), F.col("ret_close"))).alias("ret"),
        F.avg(F.when(F.col("survivor"), F.col("ret_close"))).alias("hindsight"),
        F.count_if(left).alias("left_days"),
        F.count_if(left & F.col("ret_close").isNotNull()).alias("left_priced"),
    )
    compounded = lambda c: F.when(F.count(c) > 0, F.product(1 + F.col(c)) - 1)
    return daily.where("ret is not null").groupBy(F.year("date").alias("year")).agg(
        compounded("ret").alias("index_ret"), compounded("hindsight").alias("hindsight_ret"), F.sum("left_days").alias("left_days"), F.sum("left_priced").alias("left_priced")
    )
