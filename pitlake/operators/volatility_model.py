"""Forecasts of volatility by a linear model that is fitted anew each year, to the past alone.

The model of a year is a least-squares fit. Its sums of products add up over rows, so one pass gives the sums of each year in
which outcomes became known, and running totals give every year's training set without reading rows twice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.session import materialize

AHEAD = 30
# Inputs of the model, besides a constant: known at the close of the row's day.
INPUTS = ["volatility_30d", "volatility_250", "range_30", "volatility_before"]


def forecast_rows(features: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Price features with the model's inputs, the volatility ``ahead`` rows later (``actual``) and that row's date (``known_on``)."""
    by_day = Window.partitionBy("ticker").orderBy("date")
    mean = lambda x, n: F.avg(x).over(by_day.rowsBetween(1 - n, 0))
    spread = F.try_divide(F.col("high") - F.col("low"), F.when(F.col("close") > 0, F.col("close")))
    now = F.col("volatility_30d")
    rows = features.select(
        "ticker", "date", now, mean(now, 250).alias("volatility_250"), mean(spread, 30).alias("range_30"), F.lag(now, ahead).over(by_day).alias("volatility_before"),
        F.lead(now, ahead).over(by_day).alias("actual"), F.lead("date", ahead).over(by_day).alias("known_on"),
    ).where("volatility_30d is not null and actual is not null")
    # Inputs that aren't known yet are taken to be as usual for the ticker.
    return rows.withColumns({"range_30": F.coalesce("range_30", F.lit(0.0)), "volatility_before": F.coalesce("volatility_before", "volatility_250")})


def yearly_weights(rows: DataFrame) -> dict[int, list[float]]:
    """For each calendar year the weights fitted to rows whose outcome was known before it began."""
    x = [F.lit(1.0), *map(F.col, INPUTS)]
    products = [F.sum(a * b) for k, a in enumerate(x) for b in x[k:]] + [F.sum(a * F.col("actual")) for a in x]
    years = rows.groupBy(F.year("known_on").alias("year")).agg(F.array(*products)).orderBy("year").collect()  # a row per year
    last = rows.agg(F.max(F.year("date"))).first()[0]
    upper, total, weights = np.triu_indices(len(x)), np.zeros(len(products)), {}
    for k, (year, sums) in enumerate(years):
        total += np.array(sums)
        square = np.zeros((len(x), len(x)))
        square[upper] = square.T[upper] = total[: len(upper[0])]
        # A trace of ridge keeps the fit defined where inputs are alike.
        fitted = np.linalg.lstsq(square + 1e-9 * np.trace(square) * np.eye(len(x)), total[len(upper[0]) :], rcond=None)[0]
        following = years[k + 1][0] if k + 1 < len(years) else last
        weights |= {y: fitted.tolist() for y in range(year + 1, following + 1)}
    return weights


def volatility_forecast(features: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Forecast each row's volatility ``ahead`` price rows later.

    Returns ``ticker``, ``date``, ``predicted``, ``current`` (the row's own volatility) and ``actual`` for the rows of all years that have earlier
    outcomes to learn from. Later prices never change a prediction.
    """
    rows = materialize(forecast_rows(features, ahead))
    weights = yearly_weights(rows)
    table = features.sparkSession.createDataFrame([(y, w) for y, w in weights.items()], "year int, weights array<double>")
    scored = rows.join(F.broadcast(table), F.year("date") == F.col("year"))  # a row per year
    predicted = sum((F.col("weights")[k + 1] * F.col(c) for k, c in enumerate(INPUTS)), F.col("weights")[0])
    return scored.select("ticker", "date", F.greatest(predicted, F.lit(0.0)).alias("predicted"), F.col("volatility_30d").alias("current"), "actual")
