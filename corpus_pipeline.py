"""From raw documents to token files in five stages.

Each stage takes the documents its predecessor kept and returns documents with the
same columns; the last returns the position, length and checksum of each document's ids in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.llm.common import read_table
from pitlake.llm.decontamination import drop_contaminated
from pitlake.llm.mixing import mixed_documents
from pitlake.llm.quality_classifier import fit_quality_model, with_quality
from pitlake.llm.queries import MIN_QUALITY, training_labels, written_tokens
from pitlake.llm.simhash_dedup import drop_near_duplicates
from pitlake.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality_model(docs, training_labels(read_table(spark, data_dir, "labels")))
    score = "quality_score"
    while score in docs.columns:
        score += "_"
    return with_quality(docs, model, score).where(f"{score} >= {MIN_QUALITY}").drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents' places in the token files."""
    return written_tokens(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
