"""The price backfill as it runs over weeks: again and again, as the second vendor's quota allows.

Each run starts from the price table and the failure log that the last one left. Both are folders to which a run adds
a part of its own, so a run costs what it adds, earlier rows stay as they are, and a run that stopped midway is
repeated by writing its parts again.

    prices/run=0/*.parquet (first vendor)   prices/run=1/*.parquet ...
    log/run=1/*.json   outcomes/run=1/*.parquet ...
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.functions.columns import from_vendor_symbol
from pitlake.operators.prices import NO_SECOND_SOURCE, backfill_bars, backfill_rows
from pitlake.plans.datasets import Datasets
from pitlake.session import materialize, scratch_path

LOG = "ticker string, cik string, reason string"


def run_backfill(spark: SparkSession, root: str, run: int, pending: DataFrame, replies: DataFrame) -> None:
    """One run: ask for the ``pending`` tickers (``ticker``, ``cik``) without a price row; ``replies`` is what the vendor answers.

    Adds the new price rows, the tickers that failed for the first time and every ticker's outcome.
    """
    earlier = [f"{root}/prices/run={k}" for k in range(run)]
    asked = materialize(pending.join(spark.read.parquet(*earlier).select("ticker"), "ticker", "left_anti"))
    rows = backfill_rows(asked, backfill_bars(replies), replies)
    rows.write.mode("overwrite").parquet(f"{root}/prices/run={run}")
    added = spark.read.schema(rows.schema).parquet(f"{root}/prices/run={run}").groupBy("ticker").agg(F.count("*").alias("new_rows"))

    logs = [f"{root}/log/run={k}" for k in range(1, run)]
    logged = spark.read.schema(LOG).option("mode", "FAILFAST").json(logs) if logs else spark.createDataFrame([], LOG)
    found = asked.join(added, "ticker", "left").join(logged.select("ticker", F.lit(True).alias("logged")), "ticker", "left")
    outcome = F.when(F.col("new_rows").isNull(), "failed").otherwise("filled")
    found = found.select(
        F.lit(run).alias("run"), "ticker", "cik", outcome.alias("outcome"), F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
        (F.col("new_rows").isNull() & F.col("logged").isNull()).alias("newly_logged"),
    )
    found.write.mode("overwrite").parquet(f"{root}/outcomes/run={run}")
    new = spark.read.schema(found.schema).parquet(f"{root}/outcomes/run={run}").where("newly_logged")
    new.select("ticker", "cik", F.lit(NO_SECOND_SOURCE).alias("reason")).write.mode("overwrite").json(f"{root}/log/run={run}")


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill once for each reply that a ticker got, and list every ticker tried in each run.

    Returns ``run``, ``ticker``, ``cik``, ``outcome`` (``filled`` or ``failed``), ``new_rows`` and ``newly_logged``, true on a ticker's first failure.
    """
    d, root = Datasets(spark, data_dir), scratch_path(spark, "backfill-runs")
    d.vendor_prices.write.parquet(f"{root}/prices/run=0")
    pending = materialize(d.pending_backfill)
    of_ticker = Window.partitionBy(from_vendor_symbol("ticker")).orderBy("requested_at", "request_id")  # a few replies
    replies = d.raw.backfill_responses.withColumn("run", F.row_number().over(of_ticker))
    asked = pending.select(F.col("ticker").alias("asked"))
    replies = materialize(replies.join(asked, from_vendor_symbol("ticker") == F.col("asked"), "left_semi"))
    runs = max(1, replies.agg(F.max("run")).first()[0] or 0)
    for run in range(1, runs + 1):
        run_backfill(spark, root, run, pending, replies.where(F.col("run") == run).drop("run"))
    schema = "run int, ticker string, cik string, outcome string, new_rows bigint, newly_logged boolean"
    return spark.read.schema(schema).parquet(*[f"{root}/outcomes/run={k}" for k in range(1, runs + 1)])
