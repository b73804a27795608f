"""Queries that apply each training-data operator to its whole table.

Every function takes the session and the folder of Parquet tables and returns
one row per document or page, with checksums and positions in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.common import read_table
from pitlake.llm.decontamination import contaminated
from pitlake.llm.hard_negatives import hard_negatives
from pitlake.llm.license_scan import license_notices
from pitlake.llm.mixing import mix, word_count
from pitlake.llm.permutation_index import build_index, search
from pitlake.llm.quality_classifier import fit_quality_model, with_quality
from pitlake.llm.quality_rules import judged
from pitlake.llm.secret_scan import labelled_samples, log_odds, secret_spans, spans_text
from pitlake.llm.sharding import shard_by_size
from pitlake.llm.simhash_dedup import near_duplicates
from pitlake.llm.token_alignment import token_groups, with_link_counts
from pitlake.llm.token_files import read_token_files, write_token_files
from pitlake.llm.vector_blocks import is_finite
from pitlake.llm.warc_bundles import read_archives, write_archives
from pitlake.session import materialize, scratch_path

# Appended to every document in the token files.
END_OF_DOCUMENT = 2
# A document is good from this probability on.
MIN_QUALITY = 0.3


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component and fingerprint of every document (three-word shingles, three bits)."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    fingerprint = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from its token file."""
    return written_tokens(read_table(spark, data_dir, "documents"))


def written_tokens(docs: DataFrame) -> DataFrame:
    """Write token files of ``docs`` to a new shared folder and describe each document read back from them."""
    folder = scratch_path(docs.sparkSession, "token-files")
    read = read_token_files(write_token_files(docs, tokenizer_path("word_bpe_49k.json"), folder, END_OF_DOCUMENT), folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, digest and length of every page's record, read back from the archives."""
    folder = scratch_path(spark, "warc")
    records = read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes from each document, sources weighted 3, 1, 2 in turn."""
    docs = read_table(spark, data_dir, "documents")
    rows = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.col("doc_id").alias("order_key")))
    return mix(rows).select("doc_id", "size", "source_size", "target", "taken")


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of the documents used for learning; a fifth of all ids is held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, training_labels(read_table(spark, data_dir, "labels")))
    scored = with_quality(docs, model)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= MIN_QUALITY, 1).otherwise(0).alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and place of every document; shards have nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"), F.col("doc_id").alias("tie")
    )
    placed = shard_by_size(rows, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules.

    Texts under 50 words and those with over half their words in repeated windows fail before all other rules.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = judged(read_table(spark, data_dir, "documents"), base=failed)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *measures, failed.alias("base_failed"), "kept")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_notices(read_table(spark, data_dir, "documents"))
    joined = {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    return found.withColumns(joined)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a checksum of their places, and all places."""
    docs = read_table(spark, data_dir, "documents")
    found = secret_spans(docs, log_odds(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding: ten for each of its five best positives.

    Components are scored in 256ths. Every seventh row has the next label, as if mislabelled.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    # Infinite components have no whole number; a null vector excludes the row.
    vector = F.when(is_finite(F.col("embedding")), whole)
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), vector.alias("vector"))
    return hard_negatives(rows, rows.where("id % 100 = 0"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = search(build_index(rows, neighbours=20), rows.where("id % 20 = 0"), neighbours=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer cover each document, and how usual their links are."""
    docs = read_table(spark, data_dir, "documents")
    found = token_groups(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rows = with_link_counts(found.withColumn("groups_sha256", digest).drop("groups"))
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
