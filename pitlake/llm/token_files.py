"""Token ids of documents in compact binary files.

Documents are tokenized once, ids are counted over the whole table and one
canonical Huffman code is made from the counts. Files hold documents in
ascending id order. A file is

    magic ``PLTK1``, then five little-endian unsigned 64-bit numbers: documents,
    ids, blocks, bytes of code lengths (deflated), bytes of bits; then
    the code lengths, one byte for each token id, deflated;
    per document its doc_id (signed 64-bit) and number of ids (64-bit);
    per block of a document a checkpoint: the bit offset (64-bit) at which it begins;
    the bits.

A block has at most ``BLOCK_IDS`` ids of one document and is decoded without
the blocks before it.
"""

from __future__ import annotations

import os
import struct
import sys
import types
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.llm.common import ship_with_tasks
from pitlake.llm.huffman import canonical_codes, code_lengths, decode_blocks, encode_sequences
from pitlake.session import scratch_path

ship_with_tasks(__name__)

MAGIC, BLOCK_IDS, MAX_BITS = b"PLTK1", 512, 17
# Ids encoded at once, which bounds a task's memory.
SLICE_IDS = 1 << 19
# A worker that remembers more parts of words than this forgets those that the next texts lack.
KEPT_PARTS = 500_000
# Texts are tokenized together up to about this many bytes; a worker needs some ten times as much for their words.
BATCH_BYTES = 1 << 23
# Punctuation that may close a word.
CLOSING = ".,;:!?*#$%&"
NO_ID = -(2**63)


def _joined(values: pa.BinaryArray, bounds: np.ndarray) -> pa.BinaryArray:
    """One value for each bound but the last: all ``values`` from there to the next bound, one after another."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[bounds]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), values.buffers()[2]])


class WordIds:
    """Ids of white-space separated words; remembers those of many parts of words.

    A word is put together from its stem and closing punctuation where the tokenizer
    separates those, so "word", "Word" and "word," are tokenized once. Words stay in
    Arrow columns; only new parts become Python strings.
    """

    def __init__(self, tokenizer_path: str, dtype: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.dtype = Tokenizer.from_file(tokenizer_path), dtype
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.cuts = all(ids(f"ab{mark}") == ids("ab") + ids(mark) for mark in CLOSING)
        self.folds = ids("AB") == ids("ab")
        # Some tokenizers mark the last token of a word; then a text of plain words can be cut without looking for offsets.
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array([(name or "").endswith("</w>") for name in names])
        # Some letters become a letter and a mark when composed or made small, and marks join the punctuation after them.
        letters = filter(str.isalpha, map(chr, range(0x20000)))
        self.marked = f"[{''.join(c for c in letters if not unicodedata.normalize('NFC', c).lower().isalpha())}]"
        self.parts, self.part_ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def of_texts(self, texts: pa.StringArray, end: bytes) -> pa.BinaryArray:
        """All ids of each text, then ``end``; a null text has no words."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        ends = np.cumsum(pc.list_value_length(words).to_numpy(), dtype=np.int64)
        found = words.flatten().dictionary_encode()
        ids = pa.concat_arrays([self.of_words(found.dictionary), pa.array([end], pa.binary())])
        places = np.insert(found.indices.to_numpy(), ends, len(ids) - 1)
        return _joined(ids.take(pa.array(places)), np.concatenate(([0], ends + np.arange(1, len(ends) + 1))))

    def ids_of(self, texts: list[list[bytes]]) -> list[list[bytes]]:
        """Ids of every word of several texts."""
        found = iter(self.of_words(pa.array(chain.from_iterable(texts), pa.binary())).to_pylist())
        return [list(islice(found, len(text))) for text in texts]

    def of_words(self, words: pa.Array) -> pa.BinaryArray:
        """Ids of each word."""
        if not len(words):
            return pa.array([], pa.binary())
        words = words.cast(pa.binary())
        try:
            words = words.cast(pa.string())
        except pa.ArrowInvalid:  # not UTF-8
            words = pa.array([word.decode("utf-8", "replace") for word in words.to_pylist()], pa.string())
        parts = self._parts_of(words).dictionary_encode()
        if len(self.parts) > KEPT_PARTS:
            used = pc.is_in(self.parts, value_set=parts.dictionary)
            self.parts, self.part_ids = self.parts.filter(used), self.part_ids.filter(used)
        places = pc.fill_null(pc.index_in(parts.dictionary, value_set=self.parts), -1).to_numpy().copy()
        unknown = places < 0
        new = parts.dictionary.filter(pa.array(unknown))
        places[unknown] = len(self.parts) + np.arange(len(new))
        self.parts = pa.concat_arrays([self.parts, new])
        self.part_ids = pa.concat_arrays([self.part_ids, self._tokenize(new.to_pylist())])
        return _joined(self.part_ids.take(pa.array(places).take(parts.indices)), np.arange(0, len(parts) + 1, 2))

    def _parts_of(self, words: pa.StringArray) -> pa.StringArray:
        """Two parts of each word: stem and closing punctuation if the stem has nothing but letters and digits, else the word and nothing."""
        stems = pc.ascii_rtrim(words, CLOSING) if self.cuts else words
        plain = pc.and_not(pc.utf8_is_alnum(stems), pc.match_substring_regex(stems, self.marked))
        begins = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        cuts = np.repeat(begins, 2)[:-1]
        cuts[1::2] += pc.binary_length(pc.if_else(plain, stems, words)).to_numpy()
        parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), words.buffers()[2])
        return pc.if_else(np.repeat(plain.to_numpy(zero_copy_only=False), 2), pc.ascii_lower(parts), parts) if self.folds else parts

    def _tokenize(self, parts: list[str]) -> pa.BinaryArray:
        """Tokenize many different parts in one text and cut the ids at the parts' ends."""
        found = {}

        def keep(some: list[str], ids: np.ndarray, cuts: list[int]) -> None:
            data, width = ids.tobytes(), ids.itemsize
            found.update((part, data[width * a : width * b]) for part, a, b in zip(some, cuts, cuts[1:]))

        plain, others = [p for p in parts if p.isalpha()], [p for p in parts if not p.isalpha()]
        for k in range(0, len(plain), 1000):
            some = plain[k : k + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                keep(some, ids, [0, *ends.tolist()])
            else:
                others += some
        for k in range(0, len(others), 256):
            some = others[k : k + 256]
            encoding = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0] + [len(w) + 1 for w in some])
            begins = np.fromiter((o[0] for o in encoding.offsets), np.int64, len(encoding.offsets))
            keep(some, np.array(encoding.ids, self.dtype), np.searchsorted(begins, starts).tolist())
        return pa.array([found[part] for part in parts], pa.binary())


def _word_ids(tokenizer_path: str, dtype: str) -> WordIds:
    """The worker process's own memory of words, kept from task to task."""
    kept = sys.modules.setdefault("_pitlake_worker_cache", types.ModuleType("_pitlake_worker_cache"))
    key = f"{tokenizer_path}:{dtype}"
    if not hasattr(kept, key):
        setattr(kept, key, WordIds(tokenizer_path, dtype))
    return getattr(kept, key)


def _gathered(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``BATCH_BYTES``: small ones are put together, large ones cut between texts."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.nbytes
        if size >= BATCH_BYTES:
            yield from _cut(pa.concat_batches(held))
            held, size = [], 0
    if held:
        yield from _cut(pa.concat_batches(held))


def _cut(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in pieces; without its first text, none has more than ``BATCH_BYTES`` of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(rows.column("text")), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // BATCH_BYTES)) + 1).tolist(), rows.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield rows.slice(a, b - a)


def _tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, dtype: str) -> DataFrame:
    def batches(parts):
        known = _word_ids(tokenizer_path, dtype)
        end = np.array([end_id], dtype).tobytes()
        for part in _gathered(parts):
            ids = known.of_texts(part.column("text"), end)
            for k in range(0, part.num_rows, 500):
                yield pa.RecordBatch.from_arrays([part.column("doc_id").slice(k, 500), ids.slice(k, 500)], ["doc_id", "ids"])
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(batches, "doc_id long, ids binary")


def _counted(ids: DataFrame, dtype: str, vocabulary: int) -> np.ndarray:
    """How often each id occurs in the whole table; a row per id at most reaches the driver."""

    def batches(parts):
        total = np.zeros(vocabulary, np.int64)
        for part in parts:
            for k in range(0, part.num_rows, 500):
                some = b"".join(part.column("ids").slice(k, 500).to_pylist())
                total += np.bincount(np.frombuffer(some, dtype), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for id_, n in ids.select("ids").mapInArrow(batches, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[id_] = n
    return counts


def _file_bytes(sizes: np.ndarray, bits: bytes, checkpoints: np.ndarray, doc_ids, lengths) -> bytes:
    packed = zlib.compress(lengths.tobytes())
    head = MAGIC + struct.pack("<5Q", len(doc_ids), int(sizes.sum()), len(checkpoints), len(packed), len(bits))
    return b"".join((head, packed, np.asarray(doc_ids, "<i8").tobytes(), sizes.astype("<u8").tobytes(), checkpoints.astype("<u8").tobytes(), bits))


def read_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc_ids``, ids per document and all ids of one file."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token file")
    at = len(MAGIC) + 40
    docs, total, blocks, packed, _ = struct.unpack("<5Q", data[len(MAGIC) : at])
    lengths = np.frombuffer(zlib.decompress(data[at : at + packed]), np.uint8)
    at += packed
    doc_ids = np.frombuffer(data, "<i8", docs, at)
    sizes = np.frombuffer(data, "<u8", docs, at + 8 * docs).astype(np.int64)
    checkpoints = np.frombuffer(data, "<u8", blocks, at + 16 * docs).astype(np.int64)
    ids = decode_blocks(data[at + 16 * docs + 8 * blocks :], checkpoints, _block_sizes(sizes), lengths)
    assert len(ids) == total
    return doc_ids, sizes, ids


def _block_sizes(sizes: np.ndarray) -> np.ndarray:
    """Ids in each block: full ones and a last one for every document."""
    blocks = -(-sizes // BLOCK_IDS)
    out = np.full(int(blocks.sum()), BLOCK_IDS, np.int64)
    some = sizes > 0
    out[np.cumsum(blocks)[some] - 1] = (sizes[some] - 1) % BLOCK_IDS + 1
    return out


def encoded(ids: list[bytes], dtype: str, lengths: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    """Per document its number of ids, its bits from a byte boundary on, and its blocks' bit offsets in them."""
    sizes = np.array([len(x) for x in ids], np.int64) // np.dtype(dtype).itemsize
    starts = np.concatenate(([0], np.cumsum(sizes)))
    bits, first_byte, at = encode_sequences(np.frombuffer(b"".join(ids), dtype), starts, lengths, code)
    own = [bits[a:b] for a, b in zip(first_byte.tolist(), first_byte[1:].tolist())]
    marks = [(at[a:b:BLOCK_IDS] - 8 * f).astype("<u8").tobytes() for a, b, f in zip(starts.tolist(), starts[1:].tolist(), first_byte.tolist())]
    return sizes, own, marks


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, ids_per_file: int = 1 << 22) -> DataFrame:
    """Tokenize the texts of ``docs`` and write them to ``folder``; returns ``(file, path, documents, ids)`` per file.

    The tokenizer must drop white space and never join words across it.
    ``end_id`` is appended to every document; a null text has that id alone. Rows with equal ids
    are all written, a null id first. ``folder`` is a URI or path that every machine
    reaches; it may exist. A task that runs again writes the same files again.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    vocabulary = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)
    dtype = "<u2" if vocabulary <= 1 << 16 else "<u4"
    held = scratch_path(spark, "token-ids")
    _tokenized(docs, tokenizer_path, end_id, dtype).write.option("compression", "zstd").parquet(held)
    ids = spark.read.parquet(held)
    counts = _counted(ids, dtype, vocabulary)
    lengths = code_lengths(counts, MAX_BITS)
    code = canonical_codes(lengths)

    files = max(1, -(-int(counts.sum()) // ids_per_file))
    sample = ids.select("doc_id").where("doc_id is not null").sample(min(1.0, 50_000 / max(1, int(counts[end_id]))), seed=1).limit(100_000)
    some = np.sort(np.array([r[0] for r in sample.collect()], np.int64))
    bounds = some[np.arange(1, files) * len(some) // files] if len(some) else some

    def encode(parts):
        for part in parts:
            texts, begin, held_ids = part.column("ids").to_pylist(), 0, 0
            for k, x in enumerate(texts, 1):
                held_ids += len(x)
                if held_ids < 2 * SLICE_IDS and k < len(texts):
                    continue
                sizes, own, marks = encoded(texts[begin:k], dtype, lengths, code)
                doc_ids = part.column("doc_id").slice(begin, k - begin).fill_null(NO_ID)
                file = np.searchsorted(bounds, doc_ids.to_numpy(zero_copy_only=False), "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file, pa.int32()), doc_ids, pa.array(sizes), pa.array(marks, pa.binary()), pa.array(own, pa.binary())], ["file", "doc_id", "n", "marks", "bits"]
                )
                begin, held_ids = k, 0

    def write(parts):
        from pyarrow.fs import FileSystem

        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)

        def finished(file, rows):
            doc_ids, sizes, marks, bits = zip(*rows)
            begins = np.concatenate(([0], np.cumsum([len(x) for x in bits])))[:-1]
            marks = [np.frombuffer(m, "<u8") + np.uint64(8 * int(b)) for m, b in zip(marks, begins)]
            sizes, path = np.array(sizes, np.int64), f"{root}/tokens-{file:07d}.pltk"
            with store.open_output_stream(path) as out:
                out.write(_file_bytes(sizes, b"".join(bits), np.concatenate(marks), doc_ids, lengths))
            return pa.RecordBatch.from_pylist([{"file": file, "path": path, "documents": len(rows), "ids": int(sizes.sum())}])

        now, rows = None, []
        for part in parts:
            for file, *row in zip(*(part.column(c).to_pylist() for c in ("file", "doc_id", "n", "marks", "bits"))):
                if file != now and rows:
                    yield finished(now, rows)
                    rows = []
                now = file
                rows.append(row)
        if rows:
            yield finished(now, rows)

    sorted_ids = ids.mapInArrow(encode, "file int, doc_id long, n long, marks binary, bits binary").repartition(files, "file").sortWithinPartitions("file", "doc_id", "n", "bits")
    return sorted_ids.mapInArrow(write, "file long, path string, documents long, ids long").checkpoint()


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read back the files that :func:`write_token_files` returned.

    Returns a row per document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    before = F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(parts):
        from pyarrow.fs import FileSystem

        store, _ = FileSystem.from_uri(folder)
        for part in parts:
            for path, start in zip(part.column("path").to_pylist(), part.column("start").to_pylist()):
                with store.open_input_stream(path) as data:
                    doc_ids, sizes, ids = read_file(data.read())
                ends = np.cumsum(sizes)
                for k in range(0, len(sizes), 1000):
                    some, stop = slice(k, k + 1000), ends[k : k + 1000]
                    texts = [ids[b - n : b].astype("<u4").tobytes() for n, b in zip(sizes[some].tolist(), stop.tolist())]
                    names = pa.array(doc_ids[some], mask=doc_ids[some] == NO_ID)
                    yield pa.RecordBatch.from_arrays([names, pa.array(start + stop - sizes[some]), pa.array(sizes[some]), pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    spread = placed.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 2), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
