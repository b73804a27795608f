"""Which tokens of two tokenizers cover the same bytes of a document.

Both tokenizers cover a text from its first byte to its last. Where tokens of both end, the text is
cut into groups; two tokens are linked if their byte ranges overlap.

A long document is aligned in byte ranges by many tasks. A range may begin and end anywhere,
also inside a token or a group. It yields a :class:`Fragment`: the tokens up to the first common end, which
belong to a group that began earlier, closed groups, and the tokens after the last common end. Fragments of neighbouring ranges are
joined by :func:`joined`, which is associative, so a tree of small steps gives the document.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.llm.common import ship_with_tasks, text_key
from pitlake.session import materialize, scratch_path

ship_with_tasks(__name__)

# Characters in one range of a long document, and fragments joined in one step.
RANGE_CHARACTERS, FAN_IN = 1 << 15, 8
# Words whose tokens a worker remembers before it starts anew.
CACHED_WORDS = 300_000
# Pairs of token ids whose counts are sent to all machines, the most frequent first; others are joined by a shuffle.
BROADCAST_PAIRS = 500_000

SPACES = re.compile(r"\s\s")
WORD_BORDER = re.compile(r"(?<=\S) (?=\S)")
ALIGNED = "n_a long, n_b long, n_groups long, groups binary, pairs array<long>, times array<long>"
RANGE = "doc_id {kind}, text_key long, copies long, part long"
FRAGMENT = f"{ALIGNED}, whole boolean, cut boolean, head array<struct<in_b boolean, id long, end long>>, tail array<struct<in_b boolean, id long, end long>>"

Token = tuple[bool, int, int]  # whether it is of the second tokenizer, its id, the byte offset at which it ends


@dataclass(frozen=True)
class Fragment:
    """Tokens that end in one byte range. Without a common end (``cut``) all of them are in ``head``.

    ``groups`` are the closed ones as text, ``pairs`` their links (first id times 2**32, plus second id)
    with the number of ``times``. It isn't ``whole`` if a tokenizer changed the text.
    """

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: bytes = b""
    pairs: tuple | np.ndarray = ()
    times: tuple | np.ndarray = ()
    whole: bool = True
    cut: bool = False
    head: tuple[Token, ...] = ()
    tail: tuple[Token, ...] = ()


def closed_groups(ids: list[np.ndarray], ends: list[np.ndarray], text_ends: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links in texts that stand one after another, from both tokenizers' ids and the ends of their tokens.

    Returns each text's groups as text and their number, all links in order, and the number of each text's links.
    """
    # Between two neighbouring ends of any tokens lie the bytes that one pair of tokens shares.
    every = np.union1d(*ends)
    at = [np.searchsorted(e, every) for e in ends]
    pairs = (ids[0][at[0]] << 32) + ids[1][at[1]]
    common = every[(ends[0][at[0]] == every) & (ends[1][at[1]] == every)]
    # In the order in which they are written, tokens have ascending places: two for each group.
    place = np.concatenate([2 * np.searchsorted(common, e) + k for k, e in enumerate(ends)])
    order = np.argsort(place, kind="stable")
    place, written = place[order], np.concatenate(ids)[order]
    text = np.searchsorted(text_ends, common)
    same_text = np.append(text[place[1:] // 2] == text[place[:-1] // 2], False)
    mark = np.where(~same_text, 3, np.where(np.diff(place, append=-1) == 0, 0, 1 + place % 2))
    groups = "".join(chain.from_iterable(zip(map(str, written.tolist()), map(",|;\n".__getitem__, mark.tolist()))))
    sums = [np.bincount(np.searchsorted(text_ends, e), minlength=len(text_ends)) for e in (common, every)]
    return groups.encode().split(b"\n")[:-1], sums[0], pairs, sums[1]


def group(tokens: Iterable[Token]) -> tuple[bytes, np.ndarray]:
    """Tokens between two common ends as text, and their links."""
    sides = [np.array([t[1:] for t in tokens if t[0] == side], np.int64).reshape(-1, 2) for side in (False, True)]
    (text,), _, pairs, _ = closed_groups([x[:, 0] for x in sides], [x[:, 1] for x in sides], sides[0][-1:, 1])
    return text, pairs


def fragment(tokens: Iterable[Token]) -> Fragment:
    """The fragment of tokens in the order of their ends."""
    tokens = tuple(tokens)
    ends = [{end for in_b, _, end in tokens if in_b == side} for side in (False, True)]
    cuts, n_b = sorted(ends[0] & ends[1]), sum(t[0] for t in tokens)
    found = Fragment(len(tokens) - n_b, n_b, head=tokens)
    if not cuts:
        return found
    within = lambda low, high: tuple(t for t in tokens if low < t[2] <= high)
    closed = [group(within(low, high)) for low, high in zip(cuts, cuts[1:])]
    pairs = [p for _, some in closed for p in some]
    return replace(
        found, cut=True, head=within(-1, cuts[0]), tail=within(cuts[-1], tokens[-1][2]),
        n_groups=len(closed), groups=b";".join(text for text, _ in closed), pairs=pairs, times=[1] * len(pairs),
    )


def summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with its times in all."""
    some, place = np.unique(np.asarray(pairs, np.int64), return_inverse=True)
    return some, np.bincount(place, np.asarray(times, np.int64), len(some)).astype(np.int64)


def joined(f: Fragment, g: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    sums = {"n_a": f.n_a + g.n_a, "n_b": f.n_b + g.n_b, "whole": f.whole and g.whole}
    if not g.cut:
        return replace(f, **sums, **({"tail": f.tail + g.head} if f.cut else {"head": f.head + g.head}))
    if not f.cut:
        return replace(g, **sums, head=f.head + g.head)
    text, links = group(f.tail + g.head) if f.tail or g.head else (b"", [])
    pairs, times = summed(np.concatenate((f.pairs, links, g.pairs)), np.concatenate((f.times, [1] * len(links), g.times)))
    return replace(
        g, **sums, head=f.head, n_groups=f.n_groups + bool(text) + g.n_groups,
        groups=b";".join(x for x in (f.groups, text, g.groups) if x), pairs=pairs, times=times,
    )


def document(f: Fragment) -> Fragment:
    """A document from the fragment of all its bytes: its first byte begins a group. Changed texts have no tokens."""
    if not f.whole or f.tail:
        return Fragment()
    return f if f.cut and not f.head else joined(Fragment(cut=True), f)


class Tokenizers:
    """Two tokenizers and what their tokens make of each word seen.

    Neither joins bytes across a single space between words, so each word with the space before it is tokenized
    and aligned once. Elsewhere, as at line ends with spaces, words stay together.
    """

    def __init__(self, byte_level_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces_path)
        pieces = list(map(self.b.id_to_piece, range(self.b.vocab_size())))
        if not isinstance(self.a.pre_tokenizer, pre_tokenizers.ByteLevel) or any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("tokens may join words across a space")
        # Byte-level entries write printable bytes as themselves and the others, in order, as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(sorted({*range(256)} - {*printable}))}
        entries = map(self.a.id_to_token, range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(byte_of.get(c, 63) for c in entry or "") for entry in entries]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.sizes = [np.array(list(map(len, names))) for names in (self.a_bytes, self.b_bytes)]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.counts = np.zeros((4, CACHED_WORDS + 1), np.int64)  # tokens of either, groups, whether the text was changed
        self.pair_starts, self.pairs = np.zeros(CACHED_WORDS + 2, np.int64), np.zeros(1 << 20, np.int64)

    def encoded(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Both tokenizers' ids of all words, each after a space, their number in each word, and whether a word kept its bytes."""
        text, ends = " " + " ".join(words), np.cumsum([1 + len(w.encode()) for w in words])
        ids = [np.array(x, np.int64) for x in (self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:]))]
        whole = all(b"".join(map(names.__getitem__, x.tolist())) == text.encode() for x, names in zip(ids, (self.a_bytes, self.b_bytes)))
        if len(words) > 1 and not (whole and all(w == w.strip() for w in words)):
            each = [self.encoded([w]) for w in words]
            return [np.concatenate([ids[k] for ids, _, _ in each]) for k in (0, 1)], np.concatenate([n for _, n, _ in each], 1), np.concatenate([w for _, _, w in each])
        if len(words) == 1:
            return ids, np.array([[len(x)] for x in ids]), np.array([whole])
        last = [np.searchsorted(np.cumsum(sizes[x]), ends, "right") for x, sizes in zip(ids, self.sizes)]
        return ids, np.diff(last, prepend=0), np.ones(len(words), bool)

    def tokens(self, word: str) -> tuple[list[Token], bool]:
        """Tokens of one word after a space, in the order of their ends, and whether both tokenizers kept its bytes."""
        ids, _, whole = self.encoded([word])
        tokens = [(bool(k), *t) for k, (x, sizes) in enumerate(zip(ids, self.sizes)) for t in zip(x.tolist(), np.cumsum(sizes[x]).tolist())]
        return sorted(tokens, key=lambda t: t[2]), bool(whole[0])

    def learn(self, words: list[str]) -> None:
        """Align words that aren't known."""
        for k in range(0, len(words), 1000):
            self._learn(words[k : k + 1000])

    def _learn(self, words: list[str]) -> None:
        first, end = len(self.groups), len(self.groups) + len(words)
        self.number.update(zip(words, range(first, end)))
        ids, n_tokens, whole = self.encoded(words)
        kept, links = first + np.flatnonzero(whole), np.zeros(len(words), np.int64)
        self.counts[:2, first:end], self.counts[3, first:end] = n_tokens, ~whole
        self.groups += [b""] * len(words)
        if len(kept):
            ids = [x[np.repeat(whole, n)] for x, n in zip(ids, n_tokens)]
            ends = [np.cumsum(sizes[x]) for x, sizes in zip(ids, self.sizes)]
            groups, self.counts[2, kept], pairs, links[whole] = closed_groups(ids, ends, ends[0][np.cumsum(n_tokens[0, whole]) - 1])
            for k, text in zip(kept.tolist(), groups):
                self.groups[k] = text
            begin = self.pair_starts[first]
            if begin + len(pairs) > len(self.pairs):
                self.pairs = np.resize(self.pairs, 2 * (begin + len(pairs)))
            self.pairs[begin : begin + len(pairs)] = pairs
        self.pair_starts[first + 1 : end + 1] = self.pair_starts[first] + np.cumsum(links)

    def aligned(self, texts: list[str]) -> list[Fragment]:
        """Closed fragments of whole texts, or of parts of texts between words, each after a space."""
        words = [separate_words(text) for text in texts]
        new = set(chain.from_iterable(words)).difference(self.number)
        if len(self.groups) + len(new) > CACHED_WORDS:
            if len(texts) > 1:
                half = len(texts) // 2
                return self.aligned(texts[:half]) + self.aligned(texts[half:])
            self.clear()
            new = set(words[0])
        self.learn(list(new))

        sizes = np.array(list(map(len, words)))
        used = np.fromiter(map(self.number.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        starts = np.concatenate(([0], np.cumsum(sizes)))
        sums = np.add.reduceat(self.counts[:, used], starts[:-1], axis=1).T.tolist()
        # Links of each text: those of its different words, times the words' number.
        text, known = np.repeat(np.arange(len(texts)), sizes), len(self.groups)
        each, times = np.unique(text * known + used, return_counts=True)
        text, word = np.divmod(each, known)
        begins, n = self.pair_starts[word], self.pair_starts[word + 1] - self.pair_starts[word]
        at = np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum())
        all_pairs = len(self.a_bytes) << 32
        keys, times = summed(np.repeat(text, n) * all_pairs + self.pairs[at], np.repeat(times, n))
        text, pairs = np.divmod(keys, all_pairs)
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        return [
            Fragment(n_a, n_b, n_groups, b";".join([self.groups[k] for k in used[a:b].tolist()]), pairs[c:d], times[c:d], not changed, True)
            for (n_a, n_b, n_groups, changed), a, b, c, d in zip(sums, starts.tolist(), starts[1:].tolist(), cuts, cuts[1:])
        ]


def separate_words(text: str) -> list[str]:
    """Parts of ``text`` that are tokenized on their own: it is cut at single spaces between words."""
    if text[:1].isspace() or text[-1:].isspace() or SPACES.search(text):
        return WORD_BORDER.split(text)
    return text.split(" ")


def _word_start(text: str, at: int) -> int:
    """The last border between words before ``at``, or the text's beginning."""
    while (at := text.rfind(" ", 0, at)) > 0:
        if WORD_BORDER.match(text, at):
            return at
    return 0


def _word_end(text: str, at: int) -> int:
    border = WORD_BORDER.search(text, at)
    return border.start() if border else len(text)


def byte_ranges(text: str, characters: int) -> Iterable[dict]:
    """Ranges of a text after a space, and the words that reach into each.

    ``words`` begins ``at`` so many bytes into the text; tokens that end after byte ``low`` and not after ``high`` belong to the range.
    Ranges end after a number of characters, but not inside a word longer than that, which would be tokenized many times.
    """
    low = at = low_bytes = 0
    begin, whole = 0, " " + text
    while low < len(whole):
        high = min(low + characters, len(whole))
        next_begin, end = _word_start(whole, high), _word_end(whole, high)
        if end - next_begin > characters:
            next_begin = high = end
        high_bytes = low_bytes + len(whole[low:high].encode())
        yield {"at": at, "low": low_bytes, "high": high_bytes, "words": whole[begin + 1 : end]}
        at, begin, low, low_bytes = high_bytes - len(whole[next_begin:high].encode()), next_begin, high, high_bytes


def range_fragment(tokenizers: Tokenizers, at: int, low: int, high: int, words: str) -> Fragment:
    """The fragment of one of :func:`byte_ranges`."""
    parts = separate_words(words)
    ends = at + np.cumsum([1 + len(p.encode()) for p in parts])
    # Words across an end of the range are tokenized here and next door, and each side keeps its tokens.
    first, last = int(low > at), len(parts) - int(ends[-1] > high)

    def edge(k: int) -> Fragment:
        (tokens, whole), begin = tokenizers.tokens(parts[k]), int(ends[k - 1]) if k else at
        kept = ((in_b, x, begin + end) for in_b, x, end in tokens)
        return replace(fragment(t for t in kept if low < t[2] <= high), whole=whole)

    if first > last:  # one word, across both ends
        return edge(0)
    out = [edge(0)] if first else []
    if first < last:
        out += tokenizers.aligned([" ".join(parts[first:last])])
    return reduce(joined, out + ([edge(last)] if last < len(parts) else []))


def _tokenizers(*paths: str) -> Tokenizers:
    """The worker process's own tokenizers, kept from task to task."""
    kept = sys.modules.setdefault("_pitlake_aligned_words", types.ModuleType("_pitlake_aligned_words"))
    if not hasattr(kept, ":".join(paths)):
        setattr(kept, ":".join(paths), Tokenizers(*paths))
    return getattr(kept, ":".join(paths))


def _columns(found: list[Fragment], schema: pa.Schema) -> list[pa.Array]:
    token = lambda t: dict(zip(("in_b", "id", "end"), t))
    value = lambda f, c: [token(t) for t in getattr(f, c)] if c in ("head", "tail") else getattr(f, c)
    return [pa.array([value(f, field.name) for f in found], field.type) for field in schema]


def _schema(text: str) -> pa.Schema:
    token = pa.list_(pa.struct([("in_b", pa.bool_()), ("id", pa.int64()), ("end", pa.int64())]))
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(c.split()[0], kinds.get(c.split(maxsplit=1)[1], token)) for c in re.split(r", (?![^<]*>)", text)])


def token_groups(docs: DataFrame, byte_level_path: str, pieces_path: str, range_characters: int = RANGE_CHARACTERS) -> DataFrame:
    """Align the tokens of every text of ``docs`` (``doc_id``, ``text``).

    The first tokenizer is byte-level BPE read by the tokenizers library, the second a sentencepiece model; both encode the text after a
    space. Returns a row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (such as ``1,2|3;4|5,6``), and ``pairs`` of linked ids
    (first id times 2**32, plus second id) with the number of ``times``. Null and empty texts, and those whose bytes a
    tokenizer changes, have no tokens. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    if range_characters > CACHED_WORDS:
        raise ValueError(f"a range has at most {CACHED_WORDS} characters")
    paths, kind = (byte_level_path, pieces_path), docs.schema["doc_id"].dataType.simpleString()
    aligned, parts = _schema(ALIGNED), _schema(FRAGMENT)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > range_characters

    def align(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                some = batch.slice(k, 200)
                texts = some.column("text").to_pylist()
                found = iter(_tokenizers(*paths).aligned([t for t in texts if t]) if any(texts) else ())
                done = [document(next(found)) if t else Fragment() for t in texts]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), *_columns(done, aligned)], ["doc_id", *aligned.names])

    short = docs.where(~is_long).mapInArrow(align, f"doc_id {kind}, {ALIGNED}")

    def cut(batches):
        for batch in batches:
            for k, text in enumerate(batch.column("text").to_pylist()):
                keys = {c: batch.column(c)[k] for c in ("doc_id", "text_key", "copies")}
                for part, found in enumerate(byte_ranges(text, range_characters)):
                    row = keys | {"part": part} | found
                    yield pa.RecordBatch.from_arrays([pa.array([v.as_py() if isinstance(v, pa.Scalar) else v], batch.schema.field(c).type if c in keys else None) for c, v in row.items()], list(row))

    def fragments(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("at", "low", "high", "words")))
            found = [range_fragment(_tokenizers(*paths), *row) for row in rows]
            keys = ["doc_id", "text_key", "copies", "part"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), *_columns(found, parts)], [*keys, *parts.names])

    def join(table, last=False):
        table = table.sort_by("part")
        rows = table.select(parts.names).to_pylist()
        tokens = lambda some: tuple((t["in_b"], t["id"], t["end"]) for t in some)
        found = reduce(joined, (Fragment(**row | {c: tokens(row[c]) for c in ("head", "tail")}) for row in rows))
        found, first = document(found) if last else found, table.slice(0, 1)
        keys = [first.column("doc_id"), first.column("text_key"), first.column("copies"), pa.array([first.column("part")[0].as_py() // FAN_IN])]
        return pa.Table.from_arrays([*keys, *_columns([found], parts)], ["doc_id", "text_key", "copies", "part", *parts.names])

    def join_last(table):
        return join(table, last=True)

    keys, spread = RANGE.format(kind=kind), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(is_long).groupBy("doc_id", "text").agg(F.count("*").alias("copies")).select("doc_id", text_key(F.col("text")).alias("text_key"), "copies", "text")
    ranges = texts.mapInArrow(cut, f"{keys}, at long, low long, high long, words string").repartition(spread)
    long = materialize(ranges.mapInArrow(fragments, f"{keys}, {FRAGMENT}"))
    left = (long.agg(F.max("part")).first()[0] or 0) + 1
    while left:
        # A step has its own shuffle, so no task needs more than one Python worker.
        step = join_last if left <= FAN_IN else join
        long = long.groupBy("doc_id", "text_key", F.floor(F.col("part") / FAN_IN)).applyInArrow(step, f"{keys}, {FRAGMENT}")
        left = 0 if left <= FAN_IN else -(-left // FAN_IN)

    done = long.select("doc_id", "copies", *aligned.names)
    copies = done.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")
    return short.union(copies).withColumn("groups", F.col("groups").cast("string"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Compare each document's links with how many documents hold them.

    ``aligned`` comes from :func:`token_groups`, possibly with other columns in place of ``groups``. Its rows are written to the shared
    checkpoint folder and returned with ``n_links``, ``n_best`` (links whose pair of ids is held by the most documents
    among the pairs of its first id, ties included) and ``count_sum`` (the number of documents summed over all links).
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "aligned-tokens")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).toDF("row", "pair", "times")

    counts = links.groupBy("pair").agg(F.count("*").alias("n")).withColumn("a", F.shiftright("pair", 32))
    counts = materialize(counts)
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))  # a row for each id of the first tokenizer
    counts = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    frequent = counts.orderBy(F.desc("n"), "pair").limit(BROADCAST_PAIRS)
    known = links.join(F.broadcast(frequent), "pair", "left")
    per_row = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    found = known.where("n is not null").groupBy("row").agg(*per_row)
    if counts.count() > BROADCAST_PAIRS:
        rare = known.where("n is null").select("row", "pair", "times").join(counts, "pair")
        found = found.union(rare.groupBy("row").agg(*per_row)).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    others = [c for c in rows.columns if c not in ("row", "pairs", "times")]
    return rows.join(found, "row", "left").select(*others, *zero)
