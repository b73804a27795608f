"""For every company the others whose returns move most like its own.

Correlations of all pairs are products of matrices. Tickers are put in a few large blocks. A task holds one block while half of the
others pass by in batches, and only the best peers of each ticker leave it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each series is sent to half of the blocks, so there are no more of them than memory (tickers held by a task) and parallel work ask for.
BLOCK_TICKERS = 2048
PARALLEL_BLOCKS = 23
SMALL_BLOCK = 64
# Tickers that are multiplied with a block at once.
BATCH_TICKERS = 256
# A variance this small beside the sum of squares may be rounding; the pair is then worked out by itself.
DOUBTFUL = 1e-9


def pair_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Correlation of two complete series; NaN where one is constant."""
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def correlations(a: np.ndarray, b: np.ndarray, min_days: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``a`` with each of ``b`` over the columns where neither is NaN, and the number of these; NaN below ``min_days``."""
    in_a, in_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float)
    # Series near zero keep the sums exact; a shift changes no correlation.
    x, y = (np.nan_to_num(m - np.nansum(m, axis=1, keepdims=True) / np.maximum(k.sum(axis=1, keepdims=True), 1)) for m, k in ((a, in_a), (b, in_b)))
    n = in_a @ in_b.T
    with np.errstate(all="ignore"):
        sum_x, sum_y, squares_x, squares_y = x @ in_b.T, in_a @ y.T, (x * x) @ in_b.T, in_a @ (y * y).T
        var_x, var_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
        r = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
    r[n < min_days] = np.nan
    for i, j in np.argwhere((n >= min_days) & ((var_x <= DOUBTFUL * squares_x) | (var_y <= DOUBTFUL * squares_y))):
        both = (in_a[i] * in_b[j]).astype(bool)
        r[i, j] = pair_correlation(a[i, both], b[j, both])
    return r, n.astype(np.int64)


def block_count(tickers: int) -> int:
    """In how many blocks so many tickers are put; odd, so that both half circles around a block are equal."""
    return max(-(-tickers // BLOCK_TICKERS), min(-(-tickers // SMALL_BLOCK), PARALLEL_BLOCKS)) | 1


def on_days(rows: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """A line per row with its returns on ``days``, which ascend; NaN where it has none."""
    values = np.full((len(rows), len(days)), np.nan)
    for k, (at, x) in enumerate(zip(rows.days, rows.returns)):
        place = np.minimum(np.searchsorted(days, at), len(days) - 1)
        known = days[place] == at
        values[k, place[known]] = x[known]
    return values


def greatest(r: np.ndarray, n: np.ndarray, names: np.ndarray, peers: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line the ``peers`` greatest ``r`` with their ``n`` and names; equal ones stay in order and NaN comes last."""
    order = np.argsort(-r, axis=1, kind="stable")[:, :peers]
    return np.take_along_axis(r, order, 1), np.take_along_axis(n, order, 1), np.take_along_axis(np.broadcast_to(names, r.shape), order, 1)


def as_rows(tickers: np.ndarray, r: np.ndarray, n: np.ndarray, names: np.ndarray) -> pd.DataFrame:
    found = ~np.isnan(r)
    return pd.DataFrame({"ticker": np.repeat(tickers, found.sum(axis=1)), "peer": names[found], "r": r[found], "n": n[found]})


def return_peers(returns: DataFrame, peers: int = 5, min_days: int = 250, decimals: int = 9) -> DataFrame:
    """``(ticker, rank, peer, r, n)``: the ``peers`` other tickers with the greatest correlation of ``ret_close``.

    ``returns`` has one row per ``ticker`` and ``date``. Only days on which both have a return count; pairs with fewer than ``min_days`` of them, or with a
    constant side, are left out. ``r`` is rounded to ``decimals``, then ties go to the smaller ticker.
    Blocks stand in a circle. Each is held by one task, which the blocks of the next half circle pass, so every pair meets once.
    """
    day = F.struct(F.unix_date("date").alias("day"), "ret_close")
    series = returns.where("ret_close is not null").groupBy("ticker").agg(F.sort_array(F.collect_list(day)).alias("s"))
    series = materialize(series.select("ticker", F.col("s.day").alias("days"), F.col("s.ret_close").alias("returns")))
    blocks = block_count(series.count())

    def rounded(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        r, n = correlations(a, b, min_days)
        return np.round(r, decimals), n

    def best_of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (part for batch in batches for _, part in batch.groupby(["holder", "passes"]))
        holder = None
        for (task, passes), rows in groupby(parts, lambda part: (part.holder.iat[0], part.passes.iat[0])):
            if not passes:
                rows = pd.concat(rows, ignore_index=True)
                holder, names, days = task, rows.ticker.to_numpy(), np.unique(np.concatenate(rows.days.to_list()))
                held = on_days(rows, days)
                for k in range(0, len(held), BATCH_TICKERS):
                    r, n = rounded(held[k : k + BATCH_TICKERS], held)
                    r[np.arange(len(r)), k + np.arange(len(r))] = np.nan
                    yield as_rows(names[k : k + BATCH_TICKERS], *greatest(r, n, names, peers))
            elif task == holder:
                best = np.full((len(held), 0), np.nan), np.zeros((len(held), 0), np.int64), np.empty((len(held), 0), object)
                for part in rows:
                    for k in range(0, len(part), BATCH_TICKERS):
                        passing = part[k : k + BATCH_TICKERS]
                        others = passing.ticker.to_numpy()
                        r, n = rounded(held, on_days(passing, days))
                        yield as_rows(others, *greatest(r.T, n.T, names, peers))
                        best = greatest(*(np.hstack(both) for both in zip(best, greatest(r, n, others, peers))), peers)
                yield as_rows(names, *best)

    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(blocks // 2))).alias("ahead")
    sent = series.select("*", ahead).select(F.pmod(block - F.col("ahead"), F.lit(blocks)).alias("holder"), (F.col("ahead") > 0).alias("passes"), "ticker", "days", "returns")
    dealt = sent.repartitionById(blocks, "holder").sortWithinPartitions("holder", "passes", "ticker")
    best = dealt.mapInPandas(best_of_blocks, "ticker string, peer string, r double, n long")
    place = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("r"), "peer"))
    return best.select("ticker", place.alias("rank"), "peer", "r", "n").where(F.col("rank") <= peers)
