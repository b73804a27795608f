"""License notices in documents: fixed phrases, and notices by set similarity.

A text holds a notice if nearly all words of a template stand close together, in any order: within as many words as the template
has and half as many again, which leaves room for comment signs and added words. Blocks that may hold such a place are overlapping runs
of words, also across line ends. The join that finds them is exact.
Words are ordered by how often they occur in all documents, the rarest first. A block
can reach the threshold only if it shares one of a template's first few words in this order (prefix filter), has
enough template words (length filter) and enough of them left behind the first shared one
(positional filter); what remains is verified.
"""

from __future__ import annotations

import json
import math
import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.common import text_key

# Words are runs of ASCII letters and digits and all characters beyond ASCII.
IN_WORD = r"[\p{Alnum}\P{ASCII}]"
LICENSE_WORD = IN_WORD + "+"
BETWEEN = r"[^\p{Alnum}\P{ASCII}]+"

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Wordings of notices by label, in lower case.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
CONTAINMENT = 0.9


def words_in(text: Column) -> Column:
    return F.regexp_count(text, F.lit(LICENSE_WORD))


def phrase_pattern(phrase: str) -> str:
    """Matches the first word of each place where the phrase's words follow one another, in either case."""
    first, *rest = (re.escape(w) for w in phrase.split())
    follow = "".join(BETWEEN + w for w in rest)
    # The look behind comes after the first letter, so few places need it.
    return f"(?i){first[0]}(?<!{IN_WORD}.){first[1:]}(?={follow}(?!{IN_WORD}))"


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Places of ``phrases`` (to labels) in every row of ``docs`` (``doc_id``, ``text``); a null text is empty.

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_base`` (all places), ``first_word`` and ``last_word`` (smallest and
    largest start, in words from 0, or null) and ``base_labels``, an array.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text_key(text).alias("text_key"), text.alias("text"), words_in(text).cast("long").alias("n_words"))
    rows = rows.withColumn("lowered", F.lower("text"))
    # Looking for the bare words first spares most texts the pattern.
    likely = lambda phrase: reduce(and_, (F.contains("lowered", F.lit(w)) for w in phrase.split()))
    rows = rows.withColumns({f"parts{k}": F.when(likely(p), F.split("text", phrase_pattern(p), -1)) for k, p in enumerate(phrases)})
    counts, firsts, lasts, labels = [], [], [], []
    for k, label in enumerate(phrases.values()):
        parts = F.col(f"parts{k}")
        found = F.size(parts) > 1
        counts.append(F.when(found, F.size(parts) - 1).otherwise(0))
        firsts.append(F.when(found, words_in(F.get(parts, F.lit(0)))).cast("long"))
        lasts.append(F.when(found, F.col("n_words") - words_in(F.element_at(parts, -1)) - 1))
        labels.append(F.when(found, F.lit(label)))
    least = lambda columns, pick: columns[0] if len(columns) == 1 else pick(*columns)
    return rows.select(
        "doc_id", "text_key", "n_words", sum(counts[1:], counts[0]).cast("long").alias("n_base"), least(firsts, F.least).alias("first_word"),
        least(lasts, F.greatest).alias("last_word"), F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels"),
    )


def similar_notices(docs: DataFrame, templates: list[tuple[str, str]], containment: float = CONTAINMENT) -> DataFrame:
    """Documents with a place that holds at least ``containment`` of a template's different words.

    Returns ``doc_id``, ``text_key``, ``labels`` (an array) and ``score``, the largest containment. Templates are few, so
    the lists made from them are plain literals. A place is one and a half times as long as its template, in words.
    """
    spark = docs.sparkSession
    sets = [(label, sorted(set(text.split())), len(text.split()) * 3 // 2) for label, text in templates]
    vocabulary = sorted({w for _, words, _ in sets for w in words})
    known = spark.range(1).select(F.explode(F.split(F.lit(" ".join(vocabulary)), " ")).alias("word"))
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LICENSE_WORD), F.lit(0))).alias("word")).select(F.lower("word").alias("word"))
    counts = {r[0]: r[1] for r in words.join(F.broadcast(known), "word").groupBy("word").count().collect()}  # a row per template word
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: k for k, w in enumerate(order, 1)}

    index, groups = [], []
    for label, own, within in sets:
        ranks = sorted(rank[w] for w in own)
        need = math.ceil(containment * len(ranks) - 1e-9)
        index += [{"label": label, "template": ranks, "within": within, "need": need, "place": k, "rank": r} for k, r in enumerate(ranks[: len(ranks) - need + 1])]
        size = len(ranks) - need + 1
        groups.append([[order[r - 1] for r in ranks[k : k + size]] for k in range(0, len(ranks) - size + 1, size)])
    index_type = "array<struct<label string, template array<int>, within int, need int, place int, rank int>>"
    prefixes = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(index)), index_type)))

    # One word more than a match may lack: of each group of so many template words it has at least one. Looking for these in
    # whole texts first spares most of them.
    has_any = lambda column, words: reduce(or_, (F.contains(column, F.lit(w)) for w in words))
    may_match = lambda column: reduce(or_, (reduce(and_, (has_any(column, words) for words in own)) for own in groups))
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.lower("text").alias("lowered")).where(may_match("lowered"))
    # Runs of three steps begin at every step, so any two steps of words lie whole in one.
    step = max(len(text.split()) for _, text in templates)
    texts = texts.select("doc_id", "text_key", F.regexp_extract_all("lowered", F.lit(LICENSE_WORD), F.lit(0)).alias("words"))
    begins = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(step))
    runs = F.transform(begins, lambda k: F.array_join(F.slice("words", k, 3 * step), " "))
    blocks = texts.select("doc_id", "text_key", F.explode(runs).alias("block")).where(may_match("block"))
    in_order = F.split(F.lit(" ".join(order)), " ")
    in_text = F.transform(F.split("block", " "), lambda w: F.array_position(in_order, w).cast("int"))
    ranked = blocks.select("doc_id", "text_key", in_text.alias("words"))
    ranked = ranked.withColumn("ranks", F.sort_array(F.array_distinct(F.filter("words", lambda r: r > 0))))
    shared = ranked.select("doc_id", "text_key", "words", "ranks", F.posexplode("ranks").alias("at", "rank")).join(F.broadcast(prefixes), "rank")
    enough = F.least(F.size("template") - F.col("place"), F.size("ranks") - F.col("at")) >= F.col("need")
    found = shared.where(enough).where(F.size(F.array_intersect("ranks", "template")) >= F.col("need"))
    held = lambda k: F.size(F.array_intersect(F.slice("words", k, F.col("within")), F.col("template")))
    found = found.withColumn("held", F.array_max(F.transform(F.sequence(F.lit(1), F.size("words")), held))).where("held >= need")
    found = found.select("doc_id", "text_key", "label", (F.col("held") / F.size("template")).alias("score"))
    return found.groupBy("doc_id", "text_key").agg(F.collect_set("label").alias("labels"), F.max("score").alias("score"))


def license_notices(docs: DataFrame, phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Phrases and similar notices of every row of ``docs``; ``score`` is 0 where no notice is similar.

    A null text is empty, and a repeated row is returned as often as it occurs. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = phrase_places(docs, phrases or PHRASES)
    more = similar_notices(docs, templates or TEMPLATES).select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "labels", "score")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    both = base.join(more, same, "left")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("labels", F.array().cast("array<string>"))))
    return both.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", labels.alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
