"""Figures for research (known TTM, factor portfolios, exit study, forecasts) against plain versions over the test tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitlake.operators import backtests as bt
from pitlake.operators.known_ttm import known_ttm, trailing_year
from pitlake.operators.volatility_model import volatility_forecast
from pitlake.plans import queries as q

D = dt.date


@pytest.fixture(scope="module")
def features(spark, odd):
    return q.daily_features(spark, odd).select("ticker", "date", "adj_close", "close", *bt.FACTORS).toPandas()


@pytest.fixture(scope="module")
def members(spark, odd):
    return {(r.date, r.ticker) for r in q.daily_membership(spark, odd).select("date", "ticker").collect()}


def plain_backtest(features, members, factors):
    missing = lambda v: v is None or (isinstance(v, float) and math.isnan(v))
    rows = [r for r in features.to_dict("records")]
    month = lambda d: (d.year, d.month)
    days = defaultdict(lambda: D.min)
    for r in rows:
        days[month(r["date"])] = max(days[month(r["date"])], r["date"])
    last_price = {}
    for r in sorted(rows, key=lambda r: r["date"]):
        if not missing(r["adj_close"]):
            last_price[r["ticker"], month(r["date"])] = r["adj_close"]
    found = []
    for formed in sorted(days.values())[:-1]:
        following = (formed.year + formed.month // 12, formed.month % 12 + 1)
        today = [r for r in rows if r["date"] == formed and (formed, r["ticker"]) in members and not missing(r["adj_close"]) and r["adj_close"] > 0]
        for factor in factors:
            ranked = sorted((r[factor], r["ticker"], r["adj_close"]) for r in today if not missing(r[factor]))
            returns = defaultdict(list)
            for k, (_, ticker, price) in enumerate(ranked):
                returns[1 + 5 * k // len(ranked)].append(last_price.get((ticker, following), price) / price - 1)
            found += [(factor, formed, g, len(x), sum(x) / len(x)) for g, x in returns.items()]
    return sorted(found)


def same(found, expected):
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert a[:-1] == b[:-1] and a[-1] == pytest.approx(b[-1], abs=1e-12)


def test_factor_backtest_of_a_table(spark, odd, features, members):
    found = sorted(map(tuple, q.factor_backtest(spark, odd).collect()))
    assert found
    same(found, plain_backtest(features, members, bt.FACTORS))


def test_backtest_keeps_ended_prices_and_breaks_ties_by_ticker(spark):
    days = [D(2020, 1, 30), D(2020, 1, 31), D(2020, 2, 27), D(2020, 2, 28), D(2020, 3, 2)]
    prices = {"A": [1, 1, 2, 3, 9], "B": [5, 4, None, None, None], "C": [2, 2, 1, None, 8], "D": [1, None, 1, 1, 1], "E": [1, 1, 1, 1, 1]}
    rows = [(t, d, None if p is None else float(p), 7.0) for t, x in prices.items() for d, p in zip(days, x) if p is not None or t != "B"]
    features = spark.createDataFrame(rows, "ticker string, date date, adj_close double, value double")
    members = spark.createDataFrame([(d, t) for d in days for t in "ABCD"], "date date, ticker string")
    found = sorted(map(tuple, bt.factor_backtest(features, members, ["value"], 3).collect()))
    first = [("value", days[1], 1, 1, 2.0), ("value", days[1], 2, 1, 0.0), ("value", days[1], 3, 1, -0.5)]
    # C has no price on the last day of February.
    same(found, first + [("value", days[3], 1, 1, 2.0), ("value", days[3], 2, 1, 0.0)])


def test_exit_study_of_a_table(spark, odd):
    returns, index = defaultdict(list), {r.date: r.ret for r in q.equal_weight_index(spark, odd).collect()}
    for r in q.daily_returns(spark, odd).orderBy("date").collect():
        returns[r.ticker].append((r.date, r.ret_close))
    abnormal = defaultdict(list)
    for kind, ticker, day in {(r.event_type, r.removed_ticker, r.date) for r in q.corporate_events(spark, odd).collect()}:
        rows = returns[ticker]
        zero = max((k for k, (d, _) in enumerate(rows) if day - dt.timedelta(7) <= d <= day), default=None)
        for k, (d, ret) in enumerate(rows):
            if zero is not None and abs(k - zero) <= 20 and ret is not None and index.get(d) is not None:
                abnormal[kind, k - zero].append(ret - index[d])
    found = {(r.event_type, r.day): r for r in q.exit_event_study(spark, odd).collect()}
    assert found.keys() == abnormal.keys() and found
    total = defaultdict(float)
    for (kind, day), x in sorted(abnormal.items()):
        total[kind] += sum(x) / len(x)
        r = found[kind, day]
        assert r.n == len(x) and r.mean_abnormal == pytest.approx(sum(x) / len(x), abs=1e-12) and r.cumulative == pytest.approx(total[kind], abs=1e-12)


def test_known_figures_wait_for_their_filings(spark):
    year, quarters = (D(2020, 1, 1), D(2020, 12, 31)), [(D(y, m, 1), D(y, m + 2, 30)) for y in (2020, 2021) for m in (1, 4, 7)]
    fact = lambda span, value, filed, tag="Sales", form="10-Q": (1, "us-gaap", tag, "USD", 0, *span, float(value), form, filed)
    rows = [fact(s, 10 + k, s[1] + dt.timedelta(30)) for k, s in enumerate(quarters)]
    rows += [fact(year, 50, D(2021, 2, 20), form="10-K"), fact(quarters[0], 9, D(2021, 4, 30)), fact(year, 51, D(2022, 2, 1), form="10-K"), fact(year, 99, D(2022, 3, 1), "OldSales")]
    columns = "cik long, taxonomy string, tag string, unit string, list_pos long, period_start date, period_end date, value double, form string, filed date"
    catalogue = spark.createDataFrame([("Sales", "revenue", 1, True), ("OldSales", "revenue", 2, True)], "tag string, metric string, priority int, ttm boolean")
    found = known_ttm(spark.createDataFrame(rows, columns), catalogue).orderBy("known_on")
    figures = {r.known_on: (r.period_end, r.ttm) for r in found.collect()}
    assert figures == {
        D(2020, 4, 29): (D(2020, 3, 30), None), D(2020, 7, 30): (D(2020, 6, 30), None), D(2020, 10, 30): (D(2020, 9, 30), None), D(2021, 2, 20): (D(2020, 12, 31), 50.0),
        # The first quarter of 2021 replaces that of 2020, which is restated a day later.
        D(2021, 4, 29): (D(2021, 3, 30), 50 + 13 - 10.0), D(2021, 4, 30): (D(2021, 3, 30), 50 + 13 - 9.0), D(2021, 7, 30): (D(2021, 6, 30), 50 + 13 - 9 + 14 - 11.0),
        D(2021, 10, 30): (D(2021, 9, 30), 50 + 13 - 9 + 14 - 11 + 15 - 12.0), D(2022, 2, 1): (D(2021, 9, 30), 51 + 13 - 9 + 14 - 11 + 15 - 12.0),
        D(2022, 3, 1): (D(2021, 9, 30), 51 + 13 - 9 + 14 - 11 + 15 - 12.0),
    }
    earlier = known_ttm(spark.createDataFrame([r for r in rows if r[-1] <= D(2021, 4, 29)], columns), catalogue).collect()
    assert {r.known_on: (r.period_end, r.ttm) for r in earlier} == {k: v for k, v in figures.items() if k <= D(2021, 4, 29)}
    assert trailing_year({}, {5: 1.0}) == (5, None)


def test_known_figures_of_odd_rows(spark):
    year, quarters = (D(2020, 1, 1), D(2020, 12, 31)), [(D(y, 1, 1), D(y, 3, 31)) for y in (2020, 2021)]
    fact = lambda cik, span, value, filed, tag="Sales": (cik, "us-gaap", tag, "USD", 0, *span, value, "10-K", filed)
    # Made up: a company without an id whose figure comes twice and later under an alias without a priority, and one with endless figures.
    rows = [fact(None, year, 50.0, D(2021, 2, 20))] * 2 + [fact(None, year, 7.0, D(2021, 3, 1), "Unranked")]
    rows += [fact(2, year, 50.0, D(2021, 2, 20)), *[fact(2, s, math.inf, D(2021, 5, 1)) for s in quarters], fact(2, quarters[0], 3.0, D(2021, 6, 1))]
    facts = spark.createDataFrame(rows, "cik long, taxonomy string, tag string, unit string, list_pos long, period_start date, period_end date, value double, form string, filed date")
    catalogue = spark.createDataFrame([("Sales", "revenue", 1, True), ("Unranked", "revenue", None, True)], "tag string, metric string, priority int, ttm boolean")
    known = known_ttm(facts, catalogue)
    assert {(r.cik, r.known_on): (r.metric, r.period_end, r.ttm) for r in known.collect()} == {
        (None, D(2021, 2, 20)): ("revenue", year[1], 50.0), (None, D(2021, 3, 1)): ("revenue", year[1], 50.0), (2, D(2021, 2, 20)): ("revenue", year[1], 50.0),
        (2, D(2021, 5, 1)): ("revenue", quarters[1][1], None), (2, D(2021, 6, 1)): ("revenue", quarters[1][1], math.inf),
    }
    assert known_ttm(facts.limit(0), catalogue).collect() == []
    # Filings reach the replay as Arrow tables: a pandas frame for each filing day takes most of the time.
    assert "FlatMapGroupsInArrow" in known._jdf.queryExecution().executedPlan().toString()


def test_forecasts_beat_todays_volatility_and_ignore_the_future(spark, odd):
    prices = q.price_features(spark, odd)
    found = {(r.ticker, r.date): r for r in volatility_forecast(prices).collect()}
    error = lambda c: math.sqrt(sum((r[c] - r.actual) ** 2 for r in found.values()) / len(found))
    assert found and all(r.predicted is not None for r in found.values())
    assert error("predicted") <= 0.9 * error("current")
    cut = D(2020, 1, 1)
    later = volatility_forecast(prices.withColumn("volatility_30d", F.when(F.col("date") < cut, F.col("volatility_30d")).otherwise(F.col("volatility_30d") * 3)))
    early = [r for r in later.collect() if r.date < cut]
    assert len(early) > 1000 and all(r.predicted == pytest.approx(found[r.ticker, r.date].predicted) for r in early)


def test_actual_volatility_is_thirty_rows_later(spark, odd):
    rows = pd.DataFrame([r.asDict() for r in q.price_features(spark, odd).select("ticker", "date", "volatility_30d").collect()]).sort_values(["ticker", "date"])
    rows["actual"] = rows.groupby("ticker").volatility_30d.shift(-30)
    usable = rows.dropna()
    first = min(rows.groupby("ticker").date.shift(-30)[usable.index]).year + 1
    expected = {(r.ticker, r.date): r.actual for r in usable.itertuples() if r.date.year >= first}
    assert {(r.ticker, r.date): r.actual for r in q.volatility_forecast(spark, odd).collect()} == expected
