"""Filters, mixing and shards against plain Python, on small rows with odd ones."""

from __future__ import annotations

import re
import textwrap
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitlake.llm import secret_scan
from pitlake.llm.decontamination import contaminated, drop_contaminated
from pitlake.llm.license_scan import license_notices
from pitlake.llm.mixing import apportion, capped_targets, mix, mixed_documents
from pitlake.llm.quality_classifier import fit_quality_model, score, train, with_quality
from pitlake.llm.quality_rules import Rule, cascade, judged, with_measures
from pitlake.llm.secret_scan import labelled_samples, log_odds, secret_spans, spans_text
from pitlake.llm.sharding import shard_by_size

ITEM = "A farmer named Ruth sold 12 kg of apples on the old market and then bought 3 sheep from her neighbour."


def test_sainte_lague_goes_by_highest_quotients():
    votes = [53.0, 24.0, 23.0, 0.5]
    for seats in (0, 1, 7, 50):
        won = [0] * 4
        for _ in range(seats):
            k = max(range(4), key=lambda k: (votes[k] / (2 * won[k] + 1), -k))
            won[k] += 1
        assert apportion(votes, seats) == won
    assert capped_targets([10, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([20, 295 / 3, 590 / 3])


def test_mix_meets_targets(spark):
    rows = [(k, None if k % 7 == 0 else "ab"[k % 2], k % 50) for k in range(2000)]
    taken = mix(spark.createDataFrame(rows, "order_key long, source string, size long")).collect()
    assert len(taken) == 2000 and all(r.taken <= 2 * r["size"] for r in taken)
    for source in (None, "a", "b"):
        own = [r for r in taken if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)


def test_mixed_documents_keep_columns(spark):
    docs = spark.createDataFrame([(1, " a b  c", "s", 7, "x"), (2, None, "s", 0, "y"), (3, "d", None, 1, "z")], "doc_id long, text string, source string, n_chars long, size string")
    out = mixed_documents(docs, share=2.0)
    assert out.columns == docs.columns
    assert Counter(r.text for r in out.collect()) == {" a b  c": 2, "d": 2}
    assert mixed_documents(docs.limit(0)).count() == 0


def test_mixed_documents_are_whole(spark):
    texts = {f"{k} " + "word " * (5 + k % 90) for k in range(300)}
    docs = spark.createDataFrame([(k, t, "ab"[k % 2]) for k, t in enumerate(sorted(texts))], "doc_id long, text string, source string")
    out = [r.text for r in mixed_documents(docs, share=0.7).collect()]
    assert set(out) <= texts
    assert sum(len(t.split()) for t in out) == pytest.approx(0.7 * sum(len(t.split()) for t in texts), rel=0.02)


def test_reparameterised_item_is_found(spark):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short")], "item_id long, text string")
    changed = ITEM.replace("Ruth", "Amy").replace("12 kg", "75 lb").replace("3 sheep", "9 sheep")
    docs = spark.createDataFrame([(1, "Before it. " + ITEM + " After."), (2, changed), (3, "Nothing of the kind is here, only words."), (4, None), (None, ITEM)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(1, 1), (2, 1), (None, 1)}
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 4]
    # One value of the item stands for two here.
    twice = spark.createDataFrame([(1, "one two 5 three four five six 5 seven eight nine ten")], "item_id long, text string")
    mixed = spark.createDataFrame([(1, "one two 6 three four five six 8 seven eight nine ten")], "doc_id long, text string")
    assert contaminated(mixed, twice).count() == 0


def test_items_without_windows_are_found(spark):
    numbers = "Ann gave Bob 3 apples, Carl 5 pears and Dora 7 plums"
    items = spark.createDataFrame([(1, numbers), (2, "What is 7 times 8?"), (3, "Why not?"), (4, "1 2 3 4 5 6 7 8 9 10"), (5, "If Ann has 3 and Bob 5 then Ann and Bob have 8")], "item_id long, text string")
    texts = [
        f"It says that {numbers} today.", "Then Tim gave Al 4 apples, Eve 6 pears and Joe 9 plums.", "Then Tim gave Al 4 apples, Eve 6 pears and Joe 9 nuts.",
        "Tell me what is 7 times 8 now.", "What is 7 times 9?", "He left. Why not? She did.", "I see why not all of them", "11 12 13 14 15 16 17 18 19 20 21", "0 1 2 3 4 5 6 7 8 9 10", "", None,
        "see If Ann has 3 and Bob 5 then Ann and Bob have 8",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (3, 2), (5, 3), (8, 4), (11, 5)}
    assert all(r.share == 1 for r in found)


def test_item_with_added_words_is_found(spark):
    words = [f"{a}{b}o" for a in "bdfgk" for b in ("al", "en", "il", "or", "ut", "ax", "ez", "im")]  # made up, 40 words
    item = words[:]
    item[4::10] = ["5"] * 4

    def changed(numbers):
        parts = [[*item[k : k + 4], n, *item[k + 5 : k + 10], "added"] for k, n in zip(range(0, 40, 10), numbers)]
        return " ".join(w for part in parts for w in part)

    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(item))], "item_id long, text string")
    plain = " ".join(w + " added" * (k % 10 == 9) for k, w in enumerate(words))
    # The last one has a different number for the item's only one in each part.
    docs = spark.createDataFrame([(1, "so " * 30 + plain), (2, changed("6666")), (3, changed("6789"))], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.matched, r.windows) for r in contaminated(docs, items).collect()} == {(1, 1, 12, 33), (2, 2, 12, 33)}


def test_classifier_separates_held_out_texts(spark):
    good = [f"the quiet river runs past village number {k}" for k in range(60)]
    bad = [f"BUY!!! $$$ {k} NOW!!! $$$" for k in range(60)]
    weights = train(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    assert all(score(t.encode(), weights) > 0.5 for t in good[40:]) and all(score(t.encode(), weights) < 0.5 for t in bad[40:])
    assert 0 <= score(None, weights) <= 1 and 0 <= score(b"x " * 2_000_000, weights) <= 1
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in with_quality(docs, none).collect()] == [0.5, 0.5]


def test_shards_are_even_and_gapless(spark):
    rows = [(0 if k % 3 == 0 else k * 7919, k, 1 + k % 90) for k in range(3000)]
    placed = shard_by_size(spark.createDataFrame(rows, "key long, tie long, size long"), 8).collect()
    assert len(placed) == 3000
    total = sum(r[2] for r in rows)
    for shard in range(8):
        own = [r for r in placed if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 8) <= 90
    assert shard_by_size(spark.createDataFrame([], "key long, tie long, size long"), 8).count() == 0


def test_measures_and_cascade(spark):
    texts = ["a b c x a b c", "x\nx\n \n \ny | $", "", None, "a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in with_measures(docs).collect()}
    assert got == {0: (7, 7, 0, 0, 6), 1: (5, 5, 2, 1, 0), 2: (0,) * 5, 3: (0,) * 5, 4: (4, 4, 0, 0, 4)}
    kept = with_measures(docs).select("doc_id", cascade([Rule("a", F.col("n_words") < 1), Rule("b", F.col("n_symbols") > 0)]).alias("kept"))
    assert {r.doc_id for r in kept.where("kept").collect()} == {0, 4}
    assert judged(docs.limit(0)).count() == 0


def test_license_phrases_and_notices(spark):
    texts = ["Under  the MIT-license. under the mit licenses; UNDER the mit license", "x\nLicensed under the GNU General Public License, version 3.", None, "cc by nc cc by nc"]
    found = license_notices(spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")).collect()
    rows = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found}
    assert len(found) == 5
    assert rows == {0: (2, 0, 8, ["mit"], ["mit"]), 1: (0, None, None, [], ["gpl"]), 2: (0, None, None, [], []), 3: (2, 0, 3, ["cc-by-nc"], ["cc-by-nc"])}


def test_wrapped_license_notices(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file",
    }
    before = "Some words come first.\n" * 40
    docs = [(f"{label} {width} {sign}", before[:-skip] + "\n" + textwrap.fill(text, width, initial_indent=sign, subsequent_indent=sign))
            for label, text in notices.items() for width, sign, skip in ((72, "", 1), (72, " * ", 90), (40, "rem ", 200), (30, "# ", 333))]
    found = license_notices(spark.createDataFrame(docs, "doc_id string, text string")).collect()
    assert len(found) == 16
    assert all(r.labels == [r.doc_id.split()[0]] and r.score == 1.0 for r in found)


def test_secrets_of_letters_and_short_ones(spark):
    # Invented strings, not credentials.
    secrets = ["qzvkxjwpbhtgfmcd", "XkQvZjWpRbGtHxLq", "x7Kq9ZvW3j"]
    usual = "the international handbook describes everything about regulations and responsibilities in considerable detail ======== "
    docs = spark.createDataFrame([(k, f"{usual}{s} CONSIDERABLE") for k, s in enumerate(secrets)], "doc_id long, text string")
    odds = log_odds(labelled_samples(spark.createDataFrame([(k, usual) for k in range(50)], "doc_id long, text string")))
    found = secret_spans(docs, odds).select("doc_id", spans_text(F.col("spans")).alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == {k: f"random:{len(usual)}:{len(usual) + len(s)}" for k, s in enumerate(secrets)}


def test_sample_of_ordinary_words_ignores_row_order(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "SAMPLE_DOCS", 3)
    rows = [(k, f"word{k}") for k in range(50)]
    words = [{r.text for r in labelled_samples(spark.createDataFrame(x, "doc_id long, text string")).where("text like 'word%'").collect()} for x in (rows, rows[::-1])]
    assert len(words[0]) == 3 and words[0] == words[1]


def test_secrets(spark):
    # Invented strings, not credentials.
    random = "kJ8sd7Fq2LmZx91QpTbVw0"
    texts = ["é token: abc password=token:abcdefgh", f"see {random} in section_12_of_the_manual", None, "AKIA" + "Q" * 12 + " " + "0f" * 16]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = spark.createDataFrame([(k, "see the manual in section_12 of_the_old_handbook 2024 page_7") for k in range(20)], "doc_id long, text string")
    spans = {r.doc_id: r.s for r in secret_spans(docs, log_odds(labelled_samples(words))).select("doc_id", spans_text(F.col("spans")).alias("s")).collect()}
    expected = [m.span() for m in re.finditer(random, texts[1])]
    assert spans == {0: "", 1: f"random:{expected[0][0]}:{expected[0][1]}", 2: "", 3: "access:0:16,hex:17:49"}


def test_words_of_a_notice_far_apart_are_no_notice(spark):
    texts = [
        "The scientists at MIT have released the results of a study under which drivers need a license for tests",
        "the general said in public that licensed guides may watch a gnu in the park, under rules of " + "its keepers and " * 9 + "the license of the region",
        "It is released under the new MIT license. " + "More words follow here. " * 40,
    ]
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in found} == {0: ([], 0.0), 1: ([], 0.0), 2: (["mit"], 1.0)}


def test_very_long_strings_take_linear_time(spark):
    long = "Zm9vYmFy" * 125_000  # made up, a million characters
    docs = spark.createDataFrame([(1, long), (2, "two words"), (2, "two words")], "doc_id long, text string")
    began = time.time()
    spans = secret_spans(docs, log_odds(labelled_samples(docs))).select("doc_id", F.size("spans").alias("n")).collect()
    assert len(spans) == 3 and time.time() - began < 60


def test_clashing_column_of_leaked_documents(spark):
    docs = spark.createDataFrame([(1, ITEM, "a"), (2, None, "b"), (3, "other words", "c")], "doc_id long, text string, leaked_text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert sorted(map(tuple, drop_contaminated(docs, items).collect())) == [(2, None, "b"), (3, "other words", "c")]
