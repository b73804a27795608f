"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter
from functools import reduce

import pytest

from pitlake.llm import token_alignment as ta
from pitlake.llm.queries import aligned_tokens, tokenizer_path

PATHS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Made-up texts with special tokens as plain text, unbroken runs, odd white space and a character that the pieces write as a space.
TEXTS = [
    "The quick brown fox, quoted: <|endoftext|> </s> <unk>!", " leading and  double spaces \n\n and a line\n end ", "naïve Größe 漢字かな交じり文 ﬁn\t\ttabs\r\n", "x" * 700 + " " + "0123456789" * 50,
    None, "", " ", "\n", "a▁b", "a   b　 c\x1cd", "don't we'll  it's", "🙂🙂 🙃",
]


def tokens_of(text):
    """Ids and bytes of both tokenizers' tokens, or none if a text isn't kept."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tables = ta.Tokenizers(*map(tokenizer_path, PATHS))
    tokenizer, pieces = Tokenizer.from_file(tokenizer_path(PATHS[0])), SentencePieceProcessor(model_file=tokenizer_path(PATHS[1]))
    tokenizer.encode_special_tokens = True

    def both(text):
        found = []
        for ids, names in ((tokenizer.encode(" " + text, add_special_tokens=False).ids, tables.a_bytes), (pieces.encode(text), tables.b_bytes)):
            if b"".join(names[x] for x in ids) != (" " + text).encode():
                return [[], []]
            found.append(list(zip(ids, itertools.accumulate(len(names[x]) for x in ids))))
        return found

    return [both(t) if t else [[], []] for t in text]


def walked(a, b):
    """Groups as text, and all links, by looking at every pair of tokens."""
    starts = [dict(zip(range(len(x)), [0, *(end for _, end in x)])) for x in (a, b)]
    links = [(x, y) for i, (x, end_a) in enumerate(a) for j, (y, end_b) in enumerate(b) if max(starts[0][i], starts[1][j]) < min(end_a, end_b)]
    cuts = [0, *sorted({e for _, e in a} & {e for _, e in b})]
    text = lambda tokens, low, high: ",".join(str(x) for x, end in tokens if low < end <= high)
    return ";".join(f"{text(a, *c)}|{text(b, *c)}" for c in zip(cuts, cuts[1:])), links


@pytest.mark.parametrize("characters", [1 << 15, 7, 64])
def test_texts_in_ranges_of_any_size(spark, characters):
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1)], "doc_id long, text string, part int")
    found = ta.token_groups(docs, *map(tokenizer_path, PATHS), range_characters=characters).collect()
    assert Counter(r.doc_id for r in found) == Counter([*range(len(TEXTS)), 3])
    expected = [(len(a), len(b), *walked(a, b)) for a, b in tokens_of(TEXTS)]
    for r in found:
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, groups)
        assert dict(zip(r.pairs, r.times)) == Counter((a << 32) + b for a, b in links)


def test_fragments_join_in_any_order():
    rng = random.Random(5)
    tokens = [(side, rng.randrange(50), end) for side in (False, True) for end in sorted({120, *rng.sample(range(1, 120), 60)})]
    tokens.sort(key=lambda t: t[2])
    whole = ta.document(ta.fragment(tokens))
    for _ in range(20):
        cuts = [0, *sorted(rng.sample(range(1, 120), 6)), 120]
        parts = [ta.fragment(t for t in tokens if a < t[2] <= b) for a, b in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k : k + 2] = [ta.joined(parts[k], parts[k + 1])]
        found = ta.document(parts[0])
        assert (found.n_groups, found.groups, found.n_a, found.n_b) == (whole.n_groups, whole.groups, whole.n_a, whole.n_b)
        assert dict(zip(found.pairs, found.times)) == dict(zip(whole.pairs, whole.times))
    assert reduce(ta.joined, [ta.Fragment(), ta.Fragment()]) == ta.Fragment()


def test_documents_of_a_table(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()]
    tokens = tokens_of([t for _, t in docs])
    rows = []
    for (doc_id, _), (a, b) in zip(docs, tokens):
        links, sides, i, j = [], [], 0, 0
        while i < len(a) and j < len(b):
            links.append((a[i][0], b[j][0]))
            end = a[i][1], b[j][1]
            i, j = i + (end[0] <= end[1]), j + (end[1] <= end[0])
        cuts = sorted({e for _, e in a} & {e for _, e in b})
        for tokens_of_side in (a, b):
            groups, k = [[] for _ in cuts], 0
            for token, end in tokens_of_side:
                k += end > cuts[k]
                groups[k].append(str(token))
            sides.append(groups)
        groups = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in zip(*sides))
        rows.append((doc_id, len(a), len(b), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    held = Counter(pair for row in rows for pair in set(row[4]))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = [(d, n_a, n_b, n, len(x), sum(held[p] == most[p[0]] for p in x), sum(held[p] for p in x), sha) for d, n_a, n_b, n, x, sha in rows]
    order = lambda row: tuple((v is None, v or 0) for v in row[:-1]) + (row[-1],)
    assert sorted(map(tuple, aligned_tokens(spark, odd).collect()), key=order) == sorted(expected, key=order)


def test_rare_pairs_are_joined_by_a_shuffle(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "one two three " * (k % 3) + f"number {k}") for k in range(12)], "doc_id long, text string")
    found = ta.token_groups(docs, *map(tokenizer_path, PATHS)).drop("groups")
    rows = lambda: sorted(map(tuple, ta.with_link_counts(found).collect()))
    expected = rows()
    monkeypatch.setattr(ta, "BROADCAST_PAIRS", 3)
    assert rows() == expected
    assert ta.with_link_counts(ta.token_groups(docs.limit(0), *map(tokenizer_path, PATHS))).count() == 0
