"""Upserted tables kept current by Structured Streaming.

Both tables keep, per key, the greatest value of an associative and
idempotent aggregate (``max`` of a struct).  Every micro-batch writes the
winners among its own rows to the table folder as ``batch=<id>``; the stream
itself keeps no state, however many keys it has seen.  A batch that is re-run
after a failure overwrites its own folder, so replays never duplicate.  Readers reduce the batch folders with
the same aggregate, which makes arrival order, late rows and repeated rows
irrelevant to the result.

Batches are merged into one compact table from time to time. A merge is a folder of its own that counts once it
is complete; from then on readers use it in place of the batches that it covers. As the aggregate may meet a row
twice, readers get the same rows before, during and after a merge, and a merge that was stopped midway is
simply run again. Covered folders stay until somebody deletes them.

Layout of a table folder::

    <table>/batch=0/part-*.parquet     <table>/merged=7/part-*.parquet  (all batches up to 7)
    <table>/batch=1/part-*.parquet
    ...

Each key also keeps the days on which rows of it were loaded, for :func:`load_report`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitlake.operators.filings import latest_by_unit, latest_filings

BAR_KEY = ["vendor_ticker", "date"]
# Order of the winner: latest load, then greatest close, then the other fields.
BAR_ORDER = ["loaded_at", "close", "open", "high", "low", "adj_close", "volume", "dividends", "stock_splits"]
BAR_COLUMNS = ["vendor_ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "dividends",
               "stock_splits", "loaded_at"]



def _batch_writer(winners, table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        winners(batch).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={batch_id}")

    return write


def _start(rows: DataFrame, winners, table_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = (
        rows.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(_batch_writer(winners, table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _complete(spark: SparkSession, table_path: str, kind: str) -> dict[int, str]:
    """Numbers and paths of the folders of one kind that were written completely."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(table_path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in files.listStatus(root)]
    found = {int(name.split("=")[1]): f"{table_path.rstrip('/')}/{name}" for name in names if name.startswith(f"{kind}=")}
    return {k: folder for k, folder in found.items() if files.exists(path(f"{folder}/_SUCCESS"))}


def stored_rows(spark: SparkSession, table_path: str, upto: int | None = None) -> DataFrame:
    """One row per key from the newest merge and the batches after it: the greatest value and all load days."""
    merged, batches = (_complete(spark, table_path, kind) for kind in ("merged", "batch"))
    newest = max(merged, default=-1)
    paths = [merged[k] for k in merged if k == newest] + [batches[k] for k in batches if newest < k and (upto is None or k <= upto)]
    rows = spark.read.parquet(*paths)
    (value,) = [c for c in ("b", "f") if c in rows.columns]
    keys = [c for c in rows.columns if c not in (value, "days")]
    if len(paths) == 1:  # a folder has one row per key
        return rows.select(*keys, value, "days")
    return rows.groupBy(*keys).agg(F.max(value).alias(value), F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"))  # a row per batch


def merge_batches(spark: SparkSession, table_path: str) -> None:
    """Merge all complete batches into one compact table; without new batches nothing is done."""
    last = max(_complete(spark, table_path, "batch"), default=-1)
    if last > max(_complete(spark, table_path, "merged"), default=-1):
        stored_rows(spark, table_path, last).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/merged={last}")


def load_report(rows: DataFrame) -> DataFrame:
    """Per load day how many keys were ``added`` and ``replaced`` and how many there are in ``total``; ``rows`` has each key's ``days``."""
    each = rows.select(F.posexplode(F.array_sort("days")).alias("place", "load_day"))
    daily = each.groupBy("load_day").agg(F.count_if(F.col("place") == 0).alias("added"), F.count_if(F.col("place") > 0).alias("replaced"))
    so_far = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)  # a row per day
    return daily.withColumn("total", F.sum("added").over(so_far))


# latest bar per (vendor_ticker, date) ---------------------------------------------------


def bar_winners(bars: DataFrame) -> DataFrame:
    """Per ``(vendor_ticker, date)`` the greatest ``struct(loaded_at, close, ...)`` as column ``b``."""
    day = F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone()))
    return bars.groupBy(*BAR_KEY).agg(F.max(F.struct(*BAR_ORDER)).alias("b"), F.collect_set(day).alias("days"))


def start_bar_upserts(
    bars: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert a stream of vendor bars into the price table at ``table_path``.

    ``bars`` is a streaming DataFrame with the raw bar columns.  With
    ``available_now`` the query processes everything that has arrived and
    stops; otherwise it keeps running.  Restarting with the same
    ``checkpoint_path`` resumes where it stopped.
    """
    return _start(bars, bar_winners, table_path, checkpoint_path, available_now)


def current_bars(spark: SparkSession, table_path: str) -> DataFrame:
    """The price table as of the last completed micro-batch: one row per key."""
    best = stored_rows(spark, table_path)
    return best.select(*[F.col(c) if c in BAR_KEY else F.col(f"b.{c}").alias(c) for c in BAR_COLUMNS])


# latest fact per (cik, tag, period_end, form) ----------------------------------------------


def fact_winners(facts: DataFrame) -> DataFrame:
    """Per ``(cik, tag, unit, period_end, form)`` the latest usable fact as column ``f``."""
    return latest_by_unit(facts, F.collect_set(F.when(F.col("usable"), F.col("filed"))).alias("days"))


def start_fact_upserts(
    facts: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert a stream of filed facts into the latest-facts table at ``table_path``."""
    return _start(facts, fact_winners, table_path, checkpoint_path, available_now)


def current_latest_facts(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest-filed fact per company, tag, period end and form, in the preferred unit.

    The preferred unit of a (company, tag) is decided over everything read so
    far, so a unit that appears later can replace earlier choices.
    """
    return latest_filings(stored_rows(spark, table_path)).drop("days")


def stream_parquet(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A file stream over Parquet files arriving in ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
