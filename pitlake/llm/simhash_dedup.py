"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per majority vote over the hashes of a document's
word shingles. Fingerprints a few bits apart are linked, and links join
documents to components.

Linking never compares all pairs. Equal fingerprints are one class from the
start. The 64 bits are cut into blocks; two fingerprints at most ``k`` bits
apart agree on all but ``k`` blocks, so they meet in a hash join on some choice
of agreeing blocks. Each class carries its row of the pivot table, the Hamming
distances to fixed reference fingerprints. By the triangle inequality a pair
whose rows differ by more than ``k`` in any coordinate can't be linked and is
discarded; the survivors' own distance is verified. Of the links found, a task passes on only those that
its components need.
"""

from __future__ import annotations

from itertools import combinations, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.common import ship_with_tasks, text_key
from pitlake.llm.components import connected_components, spanning_links
from pitlake.session import materialize

ship_with_tasks(__name__)

HASH_SEED = 42
BLOCKS = 6
# Fixed reference fingerprints: multiples of the 64-bit golden ratio, whose bits look random.
PIVOTS = [(k * 0x9E3779B97F4A7C15) % 2**64 for k in range(1, 9)]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text as an unsigned 64-bit integer; 0 without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    words = (text or b"").translate(lower).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = len(words) - shingle_words + 1
    shingles = map(joined.__getitem__, map(slice, starts[:n].tolist(), (ends[shingle_words - 1 :] - 1).tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    votes = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):  # bounded memory for very long texts
        votes += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, text_key, fp)`` for every row; ``fp`` is the fingerprint as a signed long."""

    def batches(parts):
        for part in parts:
            texts = part.column("text").cast(pa.binary()).to_pylist()
            fp = pa.array((_signed(simhash(t, shingle_words)) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), fp], ["doc_id", "text_key", "fp"])

    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"doc_id {kind}, text_key long, fp long")


def _pivot_row(fp: Column) -> Column:
    """Distances to the reference fingerprints, one byte each, packed in a long."""
    packed = F.lit(0).cast("long")
    for k, pivot in enumerate(PIVOTS):
        distance = F.bit_count(fp.bitwiseXOR(F.lit(_signed(pivot)))).cast("long")
        packed = packed.bitwiseOR(F.shiftleft(distance, 8 * k))
    return packed


def _pivots_allow(a: Column, b: Column, max_bits: int) -> Column:
    coordinate = lambda row, k: F.shiftright(row, 8 * k).bitwiseAND(F.lit(255))
    return F.greatest(*[F.abs(coordinate(a, k) - coordinate(b, k)) for k in range(len(PIVOTS))]) <= max_bits


def linked_fingerprints(classes: DataFrame, max_bits: int, blocks: int = BLOCKS) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints at most ``max_bits`` apart; ``classes`` has each ``fp`` once.

    A pair is returned for every choice of blocks on which it agrees.
    """
    if max_bits >= blocks:
        raise ValueError("blocks must be more than max_bits")
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    block_masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [_signed(sum(chosen)) for chosen in combinations(block_masks, blocks - max_bits)]
    keyed = classes.select(
        "fp", _pivot_row(F.col("fp")).alias("pivots"), F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "key")
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    near = (
        (F.col("a.choice") == F.col("b.choice"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fp") < F.col("b.fp"))
        & _pivots_allow(F.col("a.pivots"), F.col("b.pivots"), max_bits)
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits)
    )
    return a.join(b, near).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Component of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key``, ``fp``,
    ``component`` (a fingerprint that names the component) and
    ``component_id`` (its smallest ``doc_id``; null if all its ids are null).
    Null and empty texts have fingerprint 0 and are linked like any other.
    Columns besides ``doc_id`` and ``text`` are ignored.
    """
    rows = materialize(fingerprints(docs, shingle_words))
    classes = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(spanning_links(linked_fingerprints(classes, max_bits)))
    linked = classes.join(roots, F.col("fp") == F.col("node")).select("fp", "root", "first_id")
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(firsts, "root").select(F.col("fp").alias("linked_fp"), "root", "component_id")
    labels = classes.join(named, F.col("fp") == F.col("linked_fp"), "left").select(
        "fp",
        F.coalesce("root", "fp").alias("component"),
        F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return rows.join(labels, "fp").select("doc_id", "text_key", "fp", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    A row with a null id stays only where its component has no other. Of
    rows that repeat id and text, one stays. All columns are returned as they are.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = found.groupBy("component").agg(F.min(order).alias("kept")).select("kept.*")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select("doc", F.col("doc.doc_id").alias("id"), text_key(F.col("doc.text")).alias("key"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "key"]).select("doc.*")
