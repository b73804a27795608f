"""Near duplicates, token files and archives against brute force and exact round trips, on small rows with odd ones."""

from __future__ import annotations

import os

import numpy as np
from xxhash import xxh64_intdigest

from pitlake.llm.components import connected_components, spanning_links
from pitlake.llm.huffman import canonical_codes, code_lengths, decode_blocks, encode_sequences
from pitlake.llm.simhash_dedup import drop_near_duplicates, linked_fingerprints, near_duplicates, simhash
from pitlake.llm.token_files import read_token_files, write_token_files
from pitlake.llm.warc_bundles import read_archives, read_page, write_archives

DOCS = "doc_id long, text string, fp string"  # fp: an extra column whose name the operator uses itself


def _docs(spark):
    base = " ".join(f"word{k * k % 101}" for k in range(400))
    rows = [(5, base, "a"), (3, base.upper(), "b"), (9, base + " tail", "c"), (1, "", "d"), (2, None, "e"), (7, "two words", "f"), (None, "no id", "g"), (7, "two words", "f")]
    return spark.createDataFrame(rows, DOCS), rows


def test_simhash_is_a_majority_of_shingle_bits():
    text = "One two THREE\tfour five"
    hashes = [xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four", b"three four five")]
    assert simhash(text.encode(), 3) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash(b"One two", 3) == xxh64_intdigest(b"one two", 42)
    assert simhash(None, 3) == simhash(b" \n", 3) == 0


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63, 40, dtype=np.int64)
    flips = [int(b) ^ sum(1 << int(k) for k in rng.choice(62, n, replace=False)) for b in base for n in (1, 2, 3, 4)]
    values = sorted({*map(int, base), *flips})
    near = {(a, b) for k, a in enumerate(values) for b in values[k + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 3)
    assert {tuple(r) for r in found.collect()} == near


def test_fewer_links_keep_the_components(spark, monkeypatch):
    groups = [range(0, 60), range(100, 102), range(200, 230)]
    pairs = spark.createDataFrame([(a, b) for g in groups for a in g for b in g if a < b], "a long, b long").repartition(3)
    for nodes in (500_000, 10):
        monkeypatch.setattr("pitlake.llm.components.FOREST_NODES", nodes)
        links = spanning_links(pairs)
        assert {(r.node, r.root) for r in connected_components(links).collect()} == {(x, g[0]) for g in groups for x in g}
        assert nodes == 10 or links.count() < 3 * 92
    assert connected_components(spanning_links(pairs.limit(0))).count() == 0


def test_near_duplicates_on_odd_rows(spark):
    docs, rows = _docs(spark)
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert {(5, 3), (3, 3), (1, 1), (2, 1), (7, 7), (None, None)} <= found
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3) == 1 and 5 not in ids and ids.count(7) == 1 and ids.count(None) == 1
    assert near_duplicates(docs.limit(0)).count() == 0


def test_huffman_round_trip_and_length_limit():
    counts = np.array([2**k for k in range(20)] + [0], np.int64)
    lengths = code_lengths(counts, 8)
    assert lengths.max() <= 8 and lengths[20] == 0 and sum(2.0 ** -int(x) for x in lengths if x) == 1
    # Doubling counts give each symbol one bit more than the next larger one.
    assert code_lengths(counts, 19).tolist() == [19, *range(19, 0, -1), 0]
    symbols = np.random.default_rng(1).integers(0, 20, 5000)
    starts = np.array([0, 0, 7, 5000])
    bits, first_byte, at = encode_sequences(symbols, starts, lengths, canonical_codes(lengths))
    blocks = np.array([0, 7, 1000])
    assert first_byte[1] == 0 and (decode_blocks(bits, at[blocks], np.diff(np.append(blocks, 5000)), lengths) == symbols).all()
    assert code_lengths(np.array([0, 3]), 8).tolist() == [0, 1]


def test_token_files_equal_the_tokenizer(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["Plain words, and more.", None, "", "don't x². ΣΑΣ. ÉÉ <|endoftext|>. a b 12,5!!", "long " * 3000]
    docs = spark.createDataFrame(list(zip([4, 2, 9, -1, 3], texts)), "doc_id long, text string")
    files = write_token_files(docs, path, str(tmp_path), end_id=2, ids_per_file=1000)
    start = 0
    read = sorted(read_token_files(files, str(tmp_path)).collect())
    for row, (doc_id, text) in zip(read, sorted(zip([4, 2, 9, -1, 3], texts)), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_archives_round_trip_and_random_access(spark, tmp_path):
    from pyarrow.fs import LocalFileSystem

    html = ["<p>é</p>\r\n\r\nx", None, "", "same", "same", "same"]
    pages = spark.createDataFrame([(k, f"http://a/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    index = write_archives(pages, str(tmp_path))
    rows = {r.page_id: r for r in read_archives(index, str(tmp_path)).collect()}
    assert {k: r.refers_to for k, r in rows.items()} == {0: None, 1: 2, 2: None, 3: 5, 4: 5, 5: None}
    assert rows[0].payload == html[0].encode() and rows[4].payload is None and rows[4].payload_bytes == 4
    kept = spark.read.parquet(str(tmp_path / "index")).collect()
    assert len(kept) == len(html)
    for r in kept:
        with LocalFileSystem().open_input_file(r.path) as file:
            head, _ = read_page(file, r.frame, r.offset)
        assert head["WARC-Target-URI"] == f"http://a/{r.page_id}"
    assert read_archives(write_archives(pages.limit(0), str(tmp_path / "none")), str(tmp_path)).count() == 0
