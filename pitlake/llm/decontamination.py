"""Benchmark items in training documents, also with changed numbers, names and units.

Texts become templates: words are lower-cased and stripped of punctuation, and
numbers, names and units are replaced by typed placeholders that keep their values as
slots. Windows of template words are joined by hash. Where windows of an item meet a
document, each of the item's slot values must stand for one value all along; a re-parameterised
question passes this, a chance match of placeholders does not. Items with hardly a window to tell them from chance, as they are
short or full of numbers, are looked for as a whole.

Before the join, windows are tested against a bitmap of the benchmark's window hashes. It has a fixed size,
however large the benchmark, and lets nearly only true candidates leave the document's task.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.llm.common import ship_with_tasks, unused_name
from pitlake.session import materialize

ship_with_tasks(__name__)

WINDOW, MIN_PLAIN_WORDS = 8, 5
BITMAP_BITS = 24
# Shorter items must be sentences of their own in a document.
MIN_PHRASE = 4
# Places among exact words differ from those in the template; this keeps the two apart.
EXACT_PLACE = -(1 << 40)
BASE = 0xD6E8FEB86659FD93
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg lb lbs oz pound pounds ton tons ml l liter liters litre litres "
    "s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
    "usd eur gbp dollar dollars euro euros cent cents percent degree degrees celsius fahrenheit kelvin w kw v a hz mph kmh".split()
)
NUMBER, NAME, UNIT = 1, 2, 3


class WordCodes(dict):
    """For a word: its hash without kind bits, whether it ends a sentence, and the kind of placeholder it may be."""

    def __missing__(self, raw: bytes) -> int:
        from xxhash import xxh64_intdigest

        text = raw.decode("utf-8", "replace")
        bare = text.strip("\"'()[]{}<>.,;:!?*#$%&|_~`-")
        if re.search(r"\d", bare):
            kind = NUMBER
        elif bare.lower() in UNITS:
            kind = UNIT
        elif bare[:1].isupper() and bare[1:].islower():
            kind = NAME
        else:
            kind = 0
        ends = bool(re.search(r"[.!?:|]\W*$", text))
        code = (xxh64_intdigest(bare.lower().encode(), 7) >> 8 << 8 | ends << 3 | (not bare) << 2 | kind) & (2**64 - 1)
        if len(self) > 400_000:
            self.clear()
        self[raw] = code
        return code


def template(text: bytes | None, codes: WordCodes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Template of a text: a hash per template word, its place among the text's words, and these words.

    A capitalised word is a name unless it begins a sentence; a unit counts after a number. Names in a row are one.
    """
    words = (text or b"").split()
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    place = np.flatnonzero((code & np.uint64(4)) == 0)  # words of punctuation alone don't count
    code = code[place]
    kind = (code & np.uint64(3)).astype(np.int8)
    after_end = np.concatenate(([True], (code[:-1] & np.uint64(8)) > 0))[: len(code)]
    after_number = np.concatenate(([False], kind[:-1] == NUMBER))[: len(code)]
    kind[(kind == NAME) & after_end] = 0
    kind[(kind == UNIT) & ~after_number] = 0
    again = np.concatenate(([False], (kind[1:] == NAME) & (kind[:-1] == NAME)))[: len(code)]
    code = np.where(kind > 0, kind.astype(np.uint64), code >> np.uint64(8) << np.uint64(8))
    return code[~again], place[~again], words


def in_bitmap(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - BITMAP_BITS)
    return (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def run_hashes(code: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` codes, in a time that doesn't grow with the length."""
    if len(code) < length:
        return np.zeros(0, np.uint64)
    powers = lambda base: np.cumprod(np.full(len(code), base, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(code * powers(BASE))))
    n = len(code) - length + 1
    hashes = (sums[length:] - sums[:n]) * powers(pow(BASE, -1, 2**64))[:n]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ hashes >> np.uint64(29)


def exact_codes(words: list[bytes], codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, numbers and names included, and whether the word ends a sentence; punctuation alone doesn't count."""
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    code = code[(code & np.uint64(4)) == 0]
    return code >> np.uint64(8) << np.uint64(8), (code & np.uint64(8)) > 0


def slots_of(code: np.ndarray, place: np.ndarray, words: list[bytes], start: int, length: int) -> list[str]:
    """Words behind the placeholders among ``length`` template words."""
    return [words[place[j]].strip(b".,;:!?\"'()").decode("utf-8", "replace") for j in range(start, start + length) if code[j] < 256]


def whole_item(text: bytes | None, codes: WordCodes) -> list[tuple[int, int, list[str], str, int]]:
    """``(hash, place, slot values, kind, length)`` of a whole item: its exact words, and its template unless this is short or has few different plain words."""
    out = []
    code, place, words = template(text, codes)
    if len(code) >= WINDOW and len(np.unique(code[code > 255])) >= MIN_PLAIN_WORDS:
        # A name at the beginning looks like a plain word there, and like a name elsewhere.
        first = int(codes[words[place[0]]] & 3 == NAME)
        length = len(code) - first
        out.append((int(run_hashes(code[first:], length)[0].view(np.int64)), 0, slots_of(code, place, words, first, length), "template", length))
    exact, _ = exact_codes(words, codes)
    if len(exact):
        out.append((int(run_hashes(exact, len(exact))[0].view(np.int64)), EXACT_PLACE, [], "exact", len(exact)))
    return out


def whole_matches(text: bytes | None, codes: WordCodes, wanted: np.ndarray, lengths: dict[str, list[int]]) -> list[tuple[int, int, list[str]]]:
    """``(hash, place, slot values)`` of runs as long as whole items whose hashes are in the bitmap ``wanted``.

    Runs of few words are everyday phrases, so they count only as sentences of their own.
    """
    out = []
    if lengths["template"]:
        code, place, words = template(text, codes)
        for length in lengths["template"]:
            hashes = run_hashes(code, length)
            out += [(int(hashes[k].view(np.int64)), k, slots_of(code, place, words, k, length)) for k in np.flatnonzero(in_bitmap(hashes, wanted)).tolist()]
    if lengths["exact"]:
        exact, ends = exact_codes((text or b"").split(), codes)
        begins = np.concatenate(([True], ends[:-1]))[: len(ends)]
        ends[-1:] = True
        for length in lengths["exact"]:
            hashes = run_hashes(exact, length)
            found = in_bitmap(hashes, wanted)
            if length < MIN_PHRASE:
                found &= begins[: len(found)] & ends[length - 1 :][: len(found)]
            out += [(int(hashes[k].view(np.int64)), k, []) for k in np.flatnonzero(found).tolist()]
    return out


def windows(text: bytes | None, codes: WordCodes, wanted: np.ndarray | None = None) -> list[tuple[int, int, list[str]]]:
    """``(hash, place, slot values)`` of the template windows with enough plain words, all or those in the bitmap ``wanted``."""
    code, place, words = template(text, codes)
    n = len(code) - WINDOW + 1
    if n < 1:
        return []
    hashes, plain = np.zeros(n, np.uint64), np.zeros(n, np.int8)
    for k in range(WINDOW):
        hashes = (hashes ^ code[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        plain += code[k : k + n] > 255
    found = plain >= MIN_PLAIN_WORDS
    if wanted is not None:
        found &= in_bitmap(hashes, wanted)
    return [(int(hashes[k].view(np.int64)), k, slots_of(code, place, words, k, WINDOW)) for k in np.flatnonzero(found).tolist()]


def _windows_of(rows: DataFrame, wanted=None, lengths: dict[str, list[int]] | None = None) -> DataFrame:
    """Windows of ``rows`` (``id``, ``text``): ``id``, ``hash``, ``place``, ``slots``, ``of``, ``kind``, ``length`` and ``words`` (of the text).

    Without ``wanted`` the rows are items: all windows, and the whole item where it has fewer than two; ``of`` is the number
    of windows, at least 1. With the broadcast bitmap ``wanted`` they are documents: windows in it, and runs of ``lengths``.
    """
    schema = pa.schema([("hash", pa.int64()), ("place", pa.int64()), ("slots", pa.list_(pa.string())), ("of", pa.int64()), ("kind", pa.string()), ("length", pa.int64()), ("words", pa.int64())])

    def batches(parts):
        codes = WordCodes()
        for part in parts:
            found, owners = [], []
            for k, text in enumerate(part.column("text").cast(pa.binary())):
                text = text.as_py()
                own = [(*w, "window", WINDOW) for w in windows(text, codes, wanted and wanted.value)]
                of, n_words = max(1, len(own)), len((text or b"").split())
                if wanted:
                    own += [(*w, "whole", None) for w in whole_matches(text, codes, wanted.value, lengths)]
                elif len(own) < 2:
                    own += whole_item(text, codes)
                found += [{"hash": h, "place": p, "slots": s, "of": of, "kind": kind, "length": n, "words": n_words} for h, p, s, kind, n in own]
                owners += [k] * len(own)
            values = pa.RecordBatch.from_pylist(found, schema)
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owners, pa.int64())), *values.columns], ["id", *schema.names])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text").mapInArrow(batches, f"id {kind}, hash long, place long, slots array<string>, of long, kind string, length long, words long")


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Documents that hold benchmark items: ``(doc_id, item_id, matched, windows, share)``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. ``share`` is the part of an item's windows found near each other in the
    document with consistent slots, also with words added or missing between them; pairs from ``min_share`` on are returned. Items
    with fewer than two windows are also found as a whole, which counts as a window: word for word and, unless they are short, by
    template. Null texts have no windows. Rows of one id count as one document.
    """
    spark = docs.sparkSession
    items = materialize(_windows_of(benchmark.select(F.col("item_id").alias("id"), "text")))
    bit = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    maps = items.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits"))
    wanted = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for part, bits in maps.collect():  # 512 maps of 4 KB at most
        wanted[part * 4096 : (part + 1) * 4096] = np.frombuffer(bits, np.uint8)
    held = spark.sparkContext.broadcast(wanted)
    lengths = {"template": [], "exact": []}
    for kind, length in items.where("kind != 'window'").select("kind", "length").distinct().collect():  # lengths of unusual items, in words
        lengths[kind].append(length)
    found = _windows_of(docs.select(F.col("doc_id").alias("id"), "text"), held, lengths)
    pairs = found.alias("d").join(items.alias("b"), F.col("d.hash") == F.col("b.hash"))
    pairs = pairs.select(
        F.col("d.id").alias("doc_id"),
        F.col("b.id").alias("item_id"),
        (F.col("d.place") - F.col("b.place")).alias("shift"),
        F.col("b.place").alias("place"),
        F.col("b.of").alias("windows"),
        F.col("b.words").alias("words"),
        F.arrays_zip(F.col("b.slots").alias("item"), F.col("d.slots").alias("doc")).alias("slots"),
    )
    # An unchanged passage lies at one shift; its slots are few, as an item has only so many words.
    runs = pairs.groupBy("doc_id", "item_id", "shift").agg(
        F.collect_set("place").alias("places"), F.max("windows").alias("windows"), F.max("words").alias("words"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    )
    one_value_each = lambda slots: F.size(slots) == F.size(F.array_distinct(F.transform(slots, lambda s: s["item"])))
    runs = runs.where(one_value_each(F.col("slots")))
    # Each added or missing word begins a new shift. Bands are as wide as the item and overlap by half, so shifts up to half
    # an item apart share one; a band has few shifts, however long the document.
    band = lambda ahead: F.floor((F.col("shift") + ahead) / F.col("words"))
    near = runs.withColumn("band", F.explode(F.array(2 * band(F.lit(0)), 2 * band(F.floor(F.col("words") / 2)) + 1)))
    near = near.groupBy("doc_id", "item_id", "band").agg(
        F.max("windows").alias("windows"), F.sort_array(F.collect_list(F.struct(F.size("places").alias("n"), "shift", "places", "slots")), asc=False).alias("runs")
    )

    def add(done, run):
        """The longest run comes first; others join it if the slots stay consistent."""
        slots = F.array_union(done["slots"], run["slots"])
        return F.when(one_value_each(slots), F.struct(F.array_union(done["places"], run["places"]).alias("places"), slots.alias("slots"))).otherwise(done)

    none = F.struct(F.array().cast("array<bigint>").alias("places"), F.array().cast(runs.schema["slots"].dataType).alias("slots"))
    matched = F.aggregate("runs", none, add, lambda done: F.size(done["places"])).cast("long")
    best = near.groupBy("doc_id", "item_id").agg(F.max(F.least(matched, "windows")).alias("matched"), F.max("windows").alias("windows"))
    return best.withColumn("share", F.col("matched") / F.col("windows")).where(F.col("share") >= min_share)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; equal texts share their fate, whatever their ids."""
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaked = unused_name("leaked_text", docs.columns)
    found = contaminated(keyed, benchmark, **options).select(F.col("doc_id").alias(leaked)).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == F.col(leaked), "left_anti")
