"""Heuristic quality rules as a short-circuit cascade.

A document stays if no rule rejects it, so the order of the rules changes only the cost.
Each rule's running time and share of rejections are measured on a sample, and the rules with the
most rejections per second come first. Rules behind a rejection are not evaluated.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.common import WORD
from pitlake.session import materialize

SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS, SAMPLE_REPEATS = 1_000, 10


@dataclass(frozen=True)
class Rule:
    """Rejects documents for which ``fails`` holds, an expression over ``text`` and the measures."""

    name: str
    fails: Column


def default_rules() -> list[Rule]:
    """Rules for web text: too many symbols, odd word lengths, repeated lines, capitals and exclamation marks throughout."""
    lines = F.regexp_count("text", F.lit("\n")) + 1
    return [
        Rule("symbols", 100 * F.col("n_symbols") > 20 * F.col("n_words")),
        Rule("word_length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
        Rule("repeated_lines", 100 * F.col("n_dup_lines") > 30 * lines),
        Rule("capitals", 2 * F.regexp_count("text", F.lit(r"\p{Lu}")) > F.regexp_count("text", F.lit(r"\p{L}"))),
        Rule("exclamations", 100 * F.regexp_count("text", F.lit("!")) > 30 * F.col("n_words")),
    ]


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice, the first occurrence included."""
    # Windows as hashes: two of one text collide with a chance far below that of a hardware fault.
    hashed = lambda w, k: F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2))
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), hashed)
    same = lambda rows, x, k: x["hash"] == F.get(rows, k)["hash"]
    # Sorted by hash, equal windows are neighbours.
    by_hash = lambda hashes: F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))
    again = lambda rows: F.sort_array(F.transform(F.filter(rows, lambda x, k: same(rows, x, k - 1) | same(rows, x, k + 1)), lambda x: x["place"]))
    new_words = lambda places: F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
    count = lambda hashes: F.aggregate(_bound(_bound(by_hash(hashes), again), new_words), F.lit(0), lambda a, x: a + x)
    # Most texts have no repeated window and skip the sort.
    return _bound(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), count(hashes)).otherwise(0))


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the measures that rules use; a null text is empty.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows that occur again in the text).
    """
    of_words = lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"), _repeated_words(words).alias("n_repeat_words")
    )
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    measured = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        _bound(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), of_words).alias("of_words"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
    )
    measures = {"n_words": "of_words.n_words", "word_chars": "of_words.word_chars", "n_symbols": "n_symbols", "n_dup_lines": "n_dup_lines", "n_repeat_words": "of_words.n_repeat_words"}
    return measured.select("doc_id", "text", *[F.col(c).cast("long").alias(name) for name, c in measures.items()])


def order_by_value(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second, as measured on about ``sample_rows`` rows. An empty table keeps the order."""
    rows = docs.count()
    if not rows:
        return rules
    sample = materialize(with_measures(docs.sample(min(1.0, 2 * sample_rows / rows), seed=1).limit(sample_rows)))
    many = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS))))

    def timed(fails: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = many.agg(F.count_if(fails)).first()[0]
        return time.perf_counter() - began, rejected

    timed(F.lit(False))
    empty = timed(F.length("text") < 0)[0]
    value = {}
    for rule in rules:
        seconds, rejected = timed(rule.fails)
        value[rule.name] = rejected / max(seconds - empty, 1e-3)
    return sorted(rules, key=lambda rule: -value[rule.name])


def cascade(rules: list[Rule]) -> Column:
    """True if no rule rejects; a rule is evaluated only where those before it don't reject."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(rule.fails, False)
    return verdict.otherwise(True)


def judged(docs: DataFrame, base: Column | None = None, rules: list[Rule] | None = None) -> DataFrame:
    """Measures of every document and ``kept``; ``base`` is a condition over the measures that rejects before all rules."""
    rules = order_by_value(docs, rules or default_rules())
    first = [] if base is None else [Rule("base", base)]
    return with_measures(docs).withColumn("kept", cascade(first + rules))
