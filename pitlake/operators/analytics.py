"""Analyses of the feature table: snapshots, cross-sections, distributions.

All analyses start from :func:`valid_feature_rows`.  Aggregates run as one
``agg`` with map-side partial aggregation where possible; per-day groups hold
one row per ticker, so they stay small however long the history is.
"""

from __future__ import annotations

import datetime as _dt
import math
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pitlake.operators.membership import on_member_days
from pitlake.session import materialize

VALID_COLUMNS = [
    "date", "ticker", "close", "adj_close", "market_cap", "pe_ratio", "pb_ratio",
    "revenue", "net_income", "volatility_30d", "rsi_14", "gics_sector",
]
CORRELATION_COLUMNS = ["market_cap", "revenue", "net_income", "pe_ratio", "pb_ratio", "volatility_30d", "rsi_14"]


def is_valid_row() -> F.Column:
    """A feature row fit for analysis: positive market cap and positive close (NULLs fail)."""
    return (F.col("market_cap") > 0) & (F.col("close") > 0)


def valid_feature_rows(features: DataFrame) -> DataFrame:
    """Rows with a positive market cap and a positive close, projected to the analysed columns."""
    return features.where(is_valid_row()).select(*VALID_COLUMNS)


def ticker_history(features: DataFrame, ticker: str = "QZ", since: _dt.date = _dt.date(2020, 1, 1)) -> DataFrame:
    """One ticker's rows from ``since`` on with a P/E; filters reach the Parquet scan when read from a table."""
    return features.where(
        (F.col("ticker") == ticker) & (F.col("date") >= F.lit(since)) & F.col("pe_ratio").isNotNull()
    ).select("date", "ticker", "close", "pe_ratio", "market_cap", "revenue")


def latest_snapshot(valid: DataFrame) -> DataFrame:
    """Valid rows on the table's single latest date (not each ticker's latest).

    Each ticker's latest row is taken first, so the last date is found among one row per
    ticker and the feature plan runs once.
    """
    columns = ["date", "ticker", "market_cap", "pe_ratio", "gics_sector"]
    latest = valid.groupBy("ticker").agg(F.max_by(F.struct(*columns), "date").alias("row")).select("row.*")
    whole = Window.partitionBy()  # one row per ticker
    return latest.withColumn("last", F.max("date").over(whole)).where("date = last").select(*columns)


def sector_market_cap(snapshot: DataFrame) -> DataFrame:
    """Total market cap and company count per sector (NULL sector is its own group)."""
    return snapshot.groupBy("gics_sector").agg(
        F.sum("market_cap").alias("market_cap"), F.count(F.lit(1)).alias("n_companies")
    )


def top_market_cap(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest companies by market cap, ties by ticker; a top-k report."""
    w = Window.orderBy(F.col("market_cap").desc(), F.col("ticker").asc())
    top = snapshot.orderBy(F.col("market_cap").desc(), F.col("ticker").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ticker", "market_cap", "gics_sector")


def median_pe_by_date(valid: DataFrame) -> DataFrame:
    """Exact median P/E across tickers per day (mean of the middle two for even counts)."""
    return (
        valid.where(F.col("pe_ratio").isNotNull())
        .groupBy("date")
        .agg(F.median("pe_ratio").alias("median_pe"), F.count("pe_ratio").alias("n"))
    )


def approx_daily_pe_median(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median P/E per day from a quantile sketch; rank error at most n / accuracy."""
    return (
        valid.where(F.col("pe_ratio").isNotNull())
        .groupBy("date")
        .agg(F.percentile_approx("pe_ratio", 0.5, accuracy).alias("approx_median"), F.count("pe_ratio").alias("n"))
    )


def _rebased(valid: DataFrame, base: float) -> DataFrame:
    """``valid`` with ``level``; the features come sorted by ticker and date, so the window adds no shuffle."""
    whole = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("adj_close", ignorenulls=True).over(whole)
    return valid.withColumn("_first", first).withColumn(
        "level", F.lit(base) * F.try_divide(F.col("adj_close"), F.when(F.col("_first") != 0, F.col("_first")))
    )


def rebased_prices(valid: DataFrame, base: float = 100.0) -> DataFrame:
    """Adjusted close relative to each ticker's first non-NULL adjusted close, times ``base``."""
    return _rebased(valid, base).select("ticker", "date", "level")


def sector_performance(valid: DataFrame, base: float = 100.0) -> DataFrame:
    """Equal-weight mean rebased level per day and sector; rows without a sector are left out."""
    return (
        _rebased(valid, base)
        .where(F.col("gics_sector").isNotNull() & F.col("level").isNotNull())
        .groupBy("date", "gics_sector")
        .agg(F.avg("level").alias("level"))
    )


def feature_correlations(valid: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present.

    One aggregate holds the sums of all unordered pairs, so each task sends a single row.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = valid.agg(
        *[
            F.struct(
                F.regr_count(b, a).alias("n"), F.regr_sxx(b, a).alias("sxx"),
                F.regr_syy(b, a).alias("syy"), F.regr_sxy(b, a).alias("sxy"),
            ).alias(f"p{i}")
            for i, (a, b) in enumerate(pairs)
        ]
    )
    listed = [
        F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), F.col(f"p{i}").alias("s"))
        for i, (a, b) in enumerate(pairs)
        for x, y in sorted({(a, b), (b, a)})
    ]
    r = F.when(
        (F.col("s.n") >= 2) & (F.col("s.sxx") > 0) & (F.col("s.syy") > 0),
        F.least(F.greatest(F.try_divide(F.col("s.sxy"), F.sqrt(F.col("s.sxx") * F.col("s.syy"))), F.lit(-1.0)), F.lit(1.0)),
    )
    return sums.select(F.inline(F.array(*listed))).select("col_a", "col_b", r.alias("r"), F.col("s.n").alias("n"))


def histogram_series(valid: DataFrame) -> DataFrame:
    """The two distribution series as ``(series, v)``: P/E in (0, 75] and non-NULL volatility.

    Written once, as the curves and histograms read it for the bounds and again for the values.
    """
    in_range = (F.col("pe_ratio") > 0) & (F.col("pe_ratio") <= 75)
    series = {"pe_ratio": F.when(in_range, F.col("pe_ratio")), "volatility_30d": F.col("volatility_30d")}
    rows = F.array(*[F.struct(F.lit(name).alias("series"), v.alias("v")) for name, v in series.items()])
    return materialize(valid.select(F.inline(rows)).where(F.col("v").isNotNull()))


HISTOGRAM_BINS = {"pe_ratio": 50, "volatility_30d": 60}


def feature_histograms(series: DataFrame, bins: dict = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over [min, max] of each series, empty bins included with n = 0.

    Bin ``i`` (from 1) is ``[lo, hi)``, the last one closed; a constant series
    falls entirely in bin 1.
    """
    nb = F.create_map(*[x for k, v in bins.items() for x in (F.lit(k), F.lit(v))])
    bounds = series.groupBy("series").agg(F.min("v").alias("mn"), F.max("v").alias("mx")).withColumn(
        "nb", nb[F.col("series")]
    )
    raw = F.floor((F.col("v") - F.col("mn")) / (F.col("mx") - F.col("mn")) * F.col("nb")) + 1
    width = (F.col("mx") - F.col("mn")) / F.col("nb")
    # Rounding can put a value on an edge one bin off; the edges as reported decide.
    guess = F.least(raw, F.col("nb"))
    exact = (
        F.when(F.col("v") < F.col("mn") + (guess - 1) * width, guess - 1)
        .when((F.col("v") >= F.col("mn") + guess * width) & (guess < F.col("nb")), guess + 1)
        .otherwise(guess)
    )
    binned = series.join(F.broadcast(bounds), "series").select(
        "series", F.when(F.col("mx") == F.col("mn"), F.lit(1)).otherwise(exact).cast("int").alias("bin")
    )
    counts = binned.groupBy("series", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(
        "series", "mn", "mx", "nb", F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin")
    ).select(
        "series", "bin",
        (F.col("mn") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("mn") + F.col("bin") * width).alias("hi"),
    )
    return grid.join(counts, ["series", "bin"], "left").select(
        "series", F.col("bin").cast("int"), "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def density_curves(series: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each series on ``points`` grid points from min to max.

    Bandwidth is ``stddev * n ** (-1/5)``.  Each task adds up the kernels of its own
    values per grid point, so ``points`` rows per series leave it, however many values it has.
    """
    stats = series.groupBy("series").agg(
        F.min("v").alias("mn"), F.max("v").alias("mx"), F.stddev_samp("v").alias("sd"), F.count("v").alias("n")
    ).withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = F.when(F.lit(points) > 1, (F.col("mx") - F.col("mn")) / (points - 1)).otherwise(F.lit(0.0))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    valid = stats.where((F.col("n") >= 2) & (F.col("h") > 0))

    def kernel_sums(batches):
        sums = {}
        for batch in batches:
            for (name, low, width, h), own in batch.groupby(["series", "mn", "step", "h"]):
                grid = low + np.arange(points) * width
                for k in range(0, len(own), 1000):  # bounded memory
                    v = own.v.to_numpy()[k : k + 1000, None]
                    sums[name] = sums.get(name, 0.0) + np.exp(-0.5 * ((grid - v) / h) ** 2).sum(0)
        for name, total in sums.items():
            yield pd.DataFrame({"series": name, "point_no": np.arange(points), "k": total})

    scaled = series.join(F.broadcast(valid), "series").select("series", "v", "mn", step.alias("step"), "h")  # a row per series
    contrib = scaled.mapInPandas(kernel_sums, "series string, point_no int, k double")
    sums = contrib.groupBy("series", "point_no").agg(F.sum("k").alias("s"))
    grid = stats.select(
        "series", "mn", "mx", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no")
    ).withColumn("x", F.col("mn") + F.col("point_no") * step)
    return grid.join(sums, ["series", "point_no"], "left").select(
        "series",
        F.col("point_no").cast("int"),
        "x",
        F.when((F.col("n") >= 2) & (F.col("h") > 0), F.col("s") / (F.col("n") * F.col("h")) * norm).alias("density"),
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def _by_column(kept: DataFrame) -> DataFrame:
    """Every value ``v`` with the number ``i`` of its column."""
    return kept.select(F.posexplode(F.array(*kept.columns)).alias("i", "v")).where("v is not null")


def _at_ranks(kept: DataFrame, wanted: list[tuple]) -> dict[tuple[int, str], float | None]:
    """Interpolated values at places of the sorted columns; NULL where a place lies outside its column's bounds.

    ``wanted`` has a column's number, a name, the place and the column's bounds, pairs of values in ascending order. Values within
    bounds are counted one by one, others only together. Without bounds every value counts by itself.
    """
    spark = kept.sparkSession
    pairs = len(wanted[0][3])
    ends = [f"{end}{k}" for k in range(pairs) for end in ("lo", "hi")]
    bounds = spark.createDataFrame([(i, *[x for pair in limits for x in pair]) for i, limits in {w[0]: w[3] for w in wanted}.items()], "i int, " + ", ".join(f"{e} double" for e in ends))
    places = spark.createDataFrame([(i, q, pos, math.floor(pos), math.ceil(pos)) for i, q, pos, _ in wanted], "i int, q string, pos double, lo_rank long, hi_rank long")

    v = F.col("v")
    alone = F.coalesce(reduce(or_, [v.between(F.col(f"lo{k}"), F.col(f"hi{k}")) for k in range(pairs)]), F.lit(True))
    below = F.coalesce(*[F.when(v > F.col(f"hi{k}"), F.col(f"hi{k}")) for k in reversed(range(pairs))])
    values = _by_column(kept).join(F.broadcast(bounds), "i")  # a row per column
    counted = values.select("i", alone.alias("alone"), F.when(alone, v).otherwise(below).alias("v")).groupBy("i", "v", "alone").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("i").orderBy(F.asc_nulls_first("v"), F.desc("alone")))
    ranked = counted.withColumn("upto", upto).where("alone").join(F.broadcast(places), "i")  # three rows per column
    at = lambda rank: F.max(F.when((F.col(rank) < F.col("upto")) & (F.col(rank) >= F.col("upto") - F.col("n")), v))
    found = ranked.groupBy("i", "q", "pos", "lo_rank").agg(at("lo_rank").alias("lo"), at("hi_rank").alias("hi"))
    value = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.col("lo") + (F.col("pos") - F.col("lo_rank")) * (F.col("hi") - F.col("lo")))
    return {(r[0], r[1]): r[2] for r in found.select("i", "q", value).collect()}  # three numbers per column


def summary_statistics(features: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of every double column.

    Quartiles interpolate between order statistics at position ``p * (n - 1)`` and are exact. A quantile sketch of each column, finer for a
    greater ``accuracy``, first gives bounds around each quartile. Then only the distinct values between the bounds are ranked, and the others
    counted. Should a quartile lie outside its bounds, all values of its column are ranked. The columns are written once; the driver holds a few numbers per column.
    """
    cols = columns or _numeric_columns(features)
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    # Sketches of this size are off by less than a third of the slack.
    size, slack = min(max(accuracy // 2, 8), 65_535), 40 / accuracy
    kept = materialize(features.select(*[F.col(c).cast("double") for c in cols]))
    near = F.array(*[F.lit(min(max(p + d, 0.0), 1.0)) for p in quartiles.values() for d in (-slack, slack)])
    values = _by_column(kept).groupBy("i")
    moments = values.agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    moments = {r["i"]: r for r in moments.collect()}
    # By itself, as Spark compiles no aggregate that has a sketch among others.
    sketched = dict(values.agg(F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double("v", size), near)).collect())

    none = [(None, None)] * len(quartiles)
    # The bounds are too tight for a few values; these are all ranked.
    limits = {i: list(zip(sketched[i][::2], sketched[i][1::2])) if s["n"] > accuracy else none for i, s in moments.items()}
    wanted = [(i, q, p * (s["n"] - 1), limits[i]) for i, s in moments.items() for q, p in quartiles.items()]
    known = _at_ranks(kept, wanted) if wanted else {}
    missed = [(i, q, pos, none) for i, q, pos, _ in wanted if known.get((i, q)) is None]
    if missed:
        known |= _at_ranks(kept, missed)
    empty = {"n": 0, "mean": None, "std": None, "min": None, "max": None}
    stats = [(i, c, moments.get(i, empty)) for i, c in enumerate(cols)]
    rows = [(c, s["n"], s["mean"], s["std"], s["min"], *[known.get((i, q)) for q in quartiles], s["max"]) for i, c, s in stats]
    kinds = ", ".join(f"{c} double" for c in ("mean", "std", "min", *quartiles, "max"))
    return features.sparkSession.createDataFrame(rows, f"column string, n long, {kinds}")


def column_profile(features: DataFrame) -> DataFrame:
    """Position, name, type, row count and non-NULL count of every column, in one aggregate."""
    fields = features.schema.fields
    counts = features.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("dtype"),
                        F.col("_rows").alias("n_rows"),
                        F.col(f"c{i}").alias("n_non_null"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


def sample_preview(features: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable pseudo-random sample of at most ``n`` rows.

    Rows are ranked by a seeded hash of their key, so the same seed gives the
    same rows on any cluster; Spark keeps only the top ``n`` per task.
    """
    score = F.xxhash64(F.lit(seed), "ticker", "date")
    return features.withColumn("_score", score).orderBy("_score", "ticker", "date").limit(n).drop("_score")


def equal_weight_index(membership: DataFrame, returns: DataFrame, base: float = 100.0) -> DataFrame:
    """Equal-weight index of members' close returns: daily mean return and its compounded level.

    Only (ticker, day) pairs in the membership count, so companies enter and
    leave the index as they did.  The daily series has one row per calendar
    day at most; the compounding runs over that small series.
    """
    member_returns = on_member_days(returns.where(F.col("ret_close").isNotNull()), membership)
    daily = member_returns.groupBy("date").agg(F.avg("ret_close").alias("ret"), F.count("ret_close").alias("n"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("date", "ret", "n", (F.lit(base) * F.product(1 + F.col("ret")).over(w)).alias("level"))
