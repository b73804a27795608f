"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value, so executors need no installed copy of this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_key(text: Column) -> Column:
    """64-bit hash of a text; with the id it names a row even where ids repeat or are null."""
    return F.xxhash64(text)


def unused_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores added while ``columns`` has it already, in either case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
