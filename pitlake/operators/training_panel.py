"""The feature table as a learning set: ranks of the day, the return that followed, and a split by time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.operators.backtests import FACTORS
from pitlake.operators.membership import on_member_days
from pitlake.session import materialize

TEST_FROM = _dt.date(2022, 1, 1)


def scaled_rank(c: str) -> Column:
    """Place of a value among its day's, from 0 to 1; equal values share the middle of their places, unknown ones are in the middle of all."""
    of_day = Window.partitionBy("date")
    ascending = of_day.orderBy(F.col(c).asc_nulls_last())
    others = F.count(c).over(of_day) - 1
    equal = F.count(c).over(ascending.rangeBetween(Window.currentRow, Window.currentRow)) - 1
    place = (F.rank().over(ascending) - 1 + equal / 2) / F.when(others > 0, others)
    return F.when(F.col(c).isNotNull() & (others > 0), place).otherwise(0.5)


def training_panel(features: DataFrame, membership: DataFrame, ahead: int = 21, test_from: _dt.date = TEST_FROM, columns: list[str] = FACTORS) -> DataFrame:
    """Index members' scaled features with ``target``, the return over the ticker's next ``ahead`` priced rows, and ``split``.

    Where a ticker's prices end earlier than others', the target runs to its last price, so delisted companies stay in. A row is for training if its
    target is known before ``test_from`` and for testing if it is not older than that; rows between belong to neither.
    Ranks run over one day's members.
    """
    rows = materialize(features.where("adj_close > 0").select("ticker", "date", "adj_close", *columns))
    last_day = F.lit(rows.agg(F.max("date")).first()[0]).cast("date")
    of_ticker, price = Window.partitionBy("ticker"), F.struct("date", "adj_close")
    last = F.max(price).over(of_ticker)
    reached = F.coalesce(F.lead(price, ahead).over(of_ticker.orderBy("date")), F.when(last["date"] < last_day, last))
    members = on_member_days(rows.withColumn("reached", reached), membership)
    split = F.when(F.col("reached.date") < F.lit(test_from), "train").when(F.col("date") >= F.lit(test_from), "test")
    target = F.col("reached.adj_close") / F.col("adj_close") - 1
    panel = members.select("ticker", "date", *[scaled_rank(c).alias(c) for c in columns], target.alias("target"), F.when(F.col("reached").isNotNull(), split).alias("split"))
    return panel.where("split is not null")


def write_panel(panel: DataFrame, folder: str) -> dict[str, str]:
    """Write the training and the test rows as datasets of their own below ``folder``, which must not hold them yet; returns their paths by split."""
    panel = materialize(panel)
    paths = {split: f"{folder}/{split}" for split in ("train", "test")}
    for split, path in paths.items():
        panel.where(F.col("split") == split).write.parquet(path)
    return paths
