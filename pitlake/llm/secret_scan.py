"""Secrets in documents: known forms, and strings that look random.

Known forms are found by pattern. Other strings are judged by two Markov models of
neighbouring characters, one of random strings and one of ordinary words and identifiers, both
counted from labelled samples. A string is reported if the first explains it much better.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(CHARACTERS) + 1  # state 0: the beginning, or any other character
# Log-likelihood ratio from which a string counts as random. Among held-out strings of program texts 0.3 % reach it, many of them
# hashes; of random ones 85 % of 16 small letters, 44 % of 8 small letters and 91 % of 8 letters and digits.
MIN_LOG_ODDS = 12.0
# Documents whose words train the model of ordinary strings, and the number of random strings.
SAMPLE_DOCS, SAMPLE_STRINGS = 2_000, 5_000
SPAN = "start int, rank int, end int, kind string"


@dataclass(frozen=True)
class Form:
    """A pattern whose matches count if the given group has enough characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


FORMS = [
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]+", 0, 16),
    Form("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
]
# As short as the shortest password of the known forms.
CANDIDATE = Form("random", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}", 0, 8)


def found_spans(text: Column, form: Form, rank: int, counts: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Matches of ``form`` whose value ``counts``, as an array of ``start``, ``rank``, ``end``, ``kind`` and ``value``, in code points from 0."""
    steps = F.arrays_zip(
        F.split(text, form.pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.group)).alias("value"),
    )
    none = F.array().cast(f"array<struct<{SPAN}, value string>>")

    def add(done, step):
        start = done["at"] + F.length(step["before"])
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(form.kind).alias("kind"), step["value"].alias("value"))
        more = F.when((F.length(step["value"]) >= form.min_length) & counts(step["value"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(form.pattern), spans).otherwise(none)


def _states(text: Column) -> Column:
    """Number of each character in CHARACTERS, from 1."""
    return F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.call_function("locate", c, F.lit(CHARACTERS)))


def labelled_samples(docs: DataFrame) -> DataFrame:
    """``(text, is_random)``: random strings in the usual alphabets, and ordinary ones.

    The latter are words of a bounded number of documents without known secrets, the same words in capitals, and numbers; these are few, so
    that they don't outweigh the words of a small table.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    letters = F.regexp_replace(base64, "[^A-Za-z]", "")
    alphabets = [F.rtrim(base64, F.lit("=")), F.substring(digest, 1, 40), F.lower(letters), F.upper(F.regexp_replace(base64, "[+/=]", "")), letters]
    seeds = docs.sparkSession.range(SAMPLE_STRINGS)
    random = seeds.select(F.explode(F.array(*alphabets)).alias("text"), F.lit(True).alias("is_random"))
    numbers = seeds.where(F.col("id") < SAMPLE_STRINGS // 50).select(F.substring(F.regexp_replace(digest, "[a-f]", ""), 1, 12).alias("text"), F.lit(False).alias("is_random"))
    # The sample is chosen by hashes; texts stay where they are.
    keyed = docs.select(F.struct(F.xxhash64("doc_id"), F.xxhash64("text")).alias("key"), "text")
    last = keyed.select("key").distinct().orderBy("key").limit(SAMPLE_DOCS).agg(F.max("key").alias("last"))
    sample = keyed.join(F.broadcast(last), F.col("key") <= F.col("last")).dropDuplicates(["key"])  # one row, with the last hashes
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{3,}"), F.lit(0))).alias("text"))
    known = [F.col("text").rlike(f.pattern) for f in FORMS if f.group == 0]
    words = words.where(~(known[0] | known[1])).select(F.explode(F.array("text", F.upper("text"))).alias("text"), F.lit(False).alias("is_random"))
    return random.union(numbers).union(words)


def log_odds(samples: DataFrame) -> list[float]:
    """For each pair of neighbouring states the log ratio of its chances in random and in ordinary strings; rare pairs lean on the chance of their second character.

    A character that neither sample has says nothing. One that repeats, or follows in order as in abcdefgh, is no sign of chance.
    """
    # A pair is one number: the state before times STATES, plus the state.
    states = samples.select("is_random", _states(F.col("text")).alias("states")).where("size(states) > 0")
    before = F.concat(F.array(F.lit(0)), F.slice("states", 1, F.size("states") - 1))
    pairs = F.zip_with(before, "states", lambda last, s: last * STATES + s)
    counts = {True: [0] * STATES**2, False: [0] * STATES**2}
    for is_random, pair, n in states.select("is_random", F.explode(pairs).alias("pair")).groupBy("is_random", "pair").count().collect():
        counts[is_random][pair] = n
    befores = {k: [sum(c[s * STATES : (s + 1) * STATES]) for s in range(STATES)] for k, c in counts.items()}
    alone = {k: [0.999 * sum(c[s::STATES]) / max(1, sum(c)) + 0.001 / STATES for s in range(STATES)] for k, c in counts.items()}
    chance = lambda k, p: (counts[k][p] + STATES * alone[k][p % STATES]) / (befores[k][p // STATES] + STATES)
    odds = [round(math.log(chance(True, p) / chance(False, p)), 4) for p in range(STATES**2)]
    return [min(0.0, x) if p % STATES - p // STATES in (0, 1) else x for p, x in enumerate(odds)]


def secret_spans(docs: DataFrame, odds: list[float]) -> DataFrame:
    """Spans of every row of ``docs`` (``doc_id``, ``text``); a null text is empty.

    Returns ``doc_id``, ``base`` (known forms) and ``spans`` (these and random-looking strings that touch none of
    them), arrays of ``start``, ``rank``, ``end`` and ``kind``, ordered by start, then by form.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = F.array_sort(F.concat(*[found_spans(F.col("text"), form, k) for k, form in enumerate(FORMS)]))
    table = F.from_json(F.lit(str(odds)), "array<double>")

    def is_random(value):
        step = lambda a, s: F.struct(s.alias("last"), (a["odds"] + F.get(table, a["last"] * STATES + s)).alias("odds"))
        return F.aggregate(_states(value), F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("odds")), step, lambda a: a["odds"]) >= MIN_LOG_ODDS

    rows = rows.select("doc_id", base.alias("base"), found_spans(F.col("text"), CANDIDATE, len(FORMS), is_random).alias("candidates"))
    apart = lambda span: ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    more = F.filter("candidates", apart)
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
