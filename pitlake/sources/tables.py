"""Reading the raw input tables.

Every input is a Parquet table named after its content (``price_bars``,
``xbrl_facts`` ...) inside one folder.  Doubles are cleaned on entry: a NaN
becomes SQL NULL, because NaN compares greater than any number in Spark and
would pass threshold filters such as ``eps > 0.01``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

RAW_TABLES = (
    "listing_pages",
    "id_registry",
    "id_fallback",
    "price_bars",
    "backfill_responses",
    "facts_requests",
    "xbrl_facts",
    "metric_tags",
)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table ``{data_dir}/{name}.parquet``; a missing table raises."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return nan_to_null(spark.read.parquet(path))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, d).price_bars``; ``given`` ones aren't read."""

    def __init__(self, spark: SparkSession, data_dir: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._read: dict[str, DataFrame] = {name: nan_to_null(df) for name, df in (given or {}).items()}

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            if name not in self._read:
                self._read[name] = read_table(self.spark, self.data_dir, name)
            return self._read[name]
        raise AttributeError(name)
