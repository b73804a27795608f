"""The queries over whole tables and the pipeline against plain Python versions, on a table with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from pitlake.llm import queries as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def by_id(rows):
    found = {r[0]: r for r in rows.collect()}
    return found


def plain_fingerprint(text):
    words = WORD.findall(text.translate(ASCII_LOWER))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark, odd, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    values = np.array(sorted(set(prints.values())), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    reach = np.arange(len(values))
    while True:
        lower = np.where(near, reach[None, :], len(values)).min(1)
        if (lower == reach).all():
            break
        reach = lower
    group = dict(zip(values.tolist(), reach.tolist()))
    smallest = defaultdict(lambda: 1 << 62)
    for i, fp in prints.items():
        smallest[group[fp]] = min(smallest[group[fp]], i)
    found = {tuple(r) for r in q.simhash_components(spark, odd).collect()}
    assert found == {(i, f"{fp:016x}", smallest[group[fp]]) for i, fp in prints.items()}


def test_benchmark_leaks(spark, odd, texts):
    found = {(r.doc_id, r.item_id) for r in q.benchmark_leaks(spark, odd).collect()}
    items = {r.item_id: " ".join(WORD.findall(r.text or "")) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()}
    plain = {i: " ".join(WORD.findall(t)) for i, t in texts.items()}
    copied = {(i, k) for k, item in items.items() if item for i, t in plain.items() if item in t}
    assert copied and copied <= found
    # Whatever else is found shares a run of words with its item.
    runs = lambda text: {tuple(w[k : k + 4]) for w in [text.lower().split()] for k in range(len(w) - 3)}
    assert all(runs(plain[i]) & runs(items[k]) for i, k in found - copied)


def test_source_mix(spark, odd, texts):
    rows = by_id(q.source_mix(spark, odd))
    assert {i: r.size for i, r in rows.items()} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source").collect()}
    total, taken = Counter(), Counter()
    for i, r in rows.items():
        total[source[i]] += r.size
        taken[source[i]] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    for i, r in rows.items():
        assert r.source_size == total[source[i]] and r.target <= 2 * r.source_size + 1e-6
        assert taken[source[i]] == pytest.approx(r.target, rel=0.02, abs=500)
    assert sum({source[i]: r.target for i, r in rows.items()}.values()) == pytest.approx(1.5 * sum(total.values()))
    assert by_id(q.source_mix(spark, odd)) == rows


def test_document_quality_of_held_out_labels(spark, odd, texts):
    rows = by_id(q.document_quality(spark, odd))
    assert rows.keys() == texts.keys()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect() if r.quality is not None}
    for i, r in rows.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    judged = [(rows[i].score, label) for i, label in labels.items() if i in rows and rows[i].held_out]
    good, bad = ([s for s, label in judged if label == k] for k in (1, 0))
    assert good and bad and np.mean([g > b for g in good for b in bad]) > 0.9


def test_token_file_documents(spark, odd, texts):
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0, {}
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids + [2]
        expected[i] = (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {i: tuple(r) for i, r in by_id(q.token_file_documents(spark, odd)).items()} == expected


def test_document_shards(spark, odd, texts):
    rows, shards = by_id(q.document_shards(spark, odd)), defaultdict(list)
    for i, text in texts.items():
        data, r = text.encode(), rows[i]
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        shards[r.shard].append(r)
    largest = max(r.size for r in rows.values())
    mean = sum(r.size for r in rows.values()) / 16
    assert shards.keys() == set(range(16)) and len(rows) == len(texts)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members))) and abs(sum(r.size for r in members) - mean) <= largest


def test_rule_verdicts(spark, odd, texts):
    rows = by_id(q.rule_verdicts(spark, odd))
    for i, text in texts.items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected, i
        assert not (failed and r.kept)
    assert any(r.kept for r in rows.values())


def test_archived_pages(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    stored = {}
    for i, html in pages.items():
        stored[html] = max(i, stored.get(html, i))
    digest = lambda html: base64.b32encode(hashlib.sha1(html).digest()).decode()
    expected = {i: (i, len(h), digest(h), *(("response", None) if stored[h] == i else ("revisit", stored[h]))) for i, h in pages.items()}
    assert {i: tuple(r) for i, r in by_id(q.archived_pages(spark, odd)).items()} == expected


def test_document_licenses(spark, odd, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    rows = by_id(q.document_licenses(spark, odd))
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(ASCII_LOWER))
        places = [(k, label) for p, label in phrases.items() for own in [p.split()] for k in range(len(words)) if words[k : k + len(own)] == own]
        starts, labels = [k for k, _ in places], sorted({label for _, label in places})
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None)), i
        assert r.base_labels == ",".join(labels) and set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_document_secrets(spark, odd, texts):
    forms = [
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 16),
        ("hex", "[0-9a-f]+", 0, 0, 32),
    ]
    rows, n = by_id(q.document_secrets(spark, odd)), Counter()
    for i, text in texts.items():
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p, flags, group, least) in enumerate(forms) for m in re.finditer(p, text, flags) if len(m[group]) >= least]
        found, r = [s[2] for s in sorted(spans)], rows[i]
        kinds = Counter(s.split(":")[0] for s in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"]), i
        assert r.base_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest() and set(found) <= set(r.spans.split(","))
        n += kinds
    assert n


def tables_with(spark, odd, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_keeps_columns_and_drops_what_stages_reject(spark, odd, tmp_path):
    # Names that the stages use themselves.
    clashing = ["quality_score", "fp", "leaked_text", "shard", "range", "taken"]
    source = spark.read.parquet(f"{odd}/documents.parquet").withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in clashing})
    folder = tables_with(spark, odd, source, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in docs.collect()}
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{folder}/{k}")
        result = spark.read.parquet(f"{folder}/{k}")
        if k < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
            assert all(r[c] == f"{c}{r.doc_id}" for r in result.select("doc_id", *clashing).collect() for c in clashing)
            ids = {r.doc_id for r in result.select("doc_id").collect()}
            assert ids and (ids < kept if k < 3 else ids <= kept)
            kept, docs = ids, result
    assert {r.doc_id for r in result.collect()} == kept and result.count() == docs.count()


def test_pipeline_of_an_empty_table(spark, odd, tmp_path):
    folder = tables_with(spark, odd, spark.read.parquet(f"{odd}/documents.parquet").limit(0), tmp_path)
    assert corpus_pipeline.run(spark, folder).count() == 0
