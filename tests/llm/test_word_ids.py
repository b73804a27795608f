"""Word ids of the token files against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pitlake.llm import token_files
from pitlake.llm.queries import tokenizer_path
from pitlake.llm.token_files import WordIds

# Made-up texts: special tokens in capitals, letters whose small form is two characters, digits beyond ASCII, marks and apostrophes.
TEXTS = [
    "<|ENDOFTEXT|> <|endoftext|> <|EndOfText|>.", "İ. İSTANBUL, ßoß! ÉCOLE; naïve.", "don't DON'T, it's'", "x² 10, 1½. ٣٤.", "é. école, กำ.", "漢字。 漢字. ﬁn! ŉ. ǅ! ΑΣ. ΑΣ", "\x1cq \x85r ###,, ,.a a.b.", "",
]


def test_ids_are_the_tokenizers(spark, odd):
    texts = TEXTS + [r.text or "" for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("text").collect()]
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), WordIds(path, "<u2")
    found = words.ids_of([t.encode().split() for t in texts])
    for text, ids in zip(texts, found):
        assert np.frombuffer(b"".join(ids), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_many_texts_at_once_and_with_little_memory(spark, monkeypatch):
    """New words are tokenized once, whatever their case and closing marks; forgotten ones are found again."""
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), WordIds(path, "<u2")
    monkeypatch.setattr(token_files, "KEPT_PARTS", 20)
    # A letter that composes to a letter and a mark, and decomposed letters, made up for the test.
    texts = [*TEXTS, None, "\u0958. \u0958", "e\u0301. E\u0301", "Word word, WORD."]
    for some in (texts, texts[::-1], ["", None], texts[3:]):
        found = words.of_texts(pa.array(some, pa.string()), np.array([2], "<u2").tobytes())
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in some]
        assert [np.frombuffer(ids, "<u2").tolist() for ids in found.to_pylist()] == expected
    assert words.parts.to_pylist().count("word") == 1 and "Word" not in words.parts.to_pylist()


def test_bytes_that_are_not_text():
    path = tokenizer_path("word_bpe_49k.json")
    broken = b"ab\xff. cd"  # made up for the test
    texts = pa.array([broken], pa.binary()).view(pa.string())
    ids = WordIds(path, "<u2").of_texts(texts, b"")[0].as_py()
    assert np.frombuffer(ids, "<u2").tolist() == Tokenizer.from_file(path).encode(broken.decode("utf-8", "replace"), add_special_tokens=False).ids


def test_texts_tokenized_together_are_bounded(monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_BYTES", 1000)
    sizes = [300, 0, 5000, 10, None, 990, 400] * 20 + [20] * 500
    rows = pa.record_batch({"doc_id": range(len(sizes)), "text": pa.array([n if n is None else "a" * n for n in sizes], pa.string())})
    small = [rows.slice(k, 1) for k in range(640)]
    for given in ([rows], small, [rows.slice(0, 0)], [rows.slice(5, 300), rows.slice(305)]):
        pieces = list(token_files._gathered(iter(given)))
        assert pa.Table.from_batches(pieces) == pa.Table.from_batches(given).combine_chunks()
        for piece in pieces:
            assert sum(len(text or "") for text in piece.column("text").to_pylist()[1:]) <= 1000
    assert len(list(token_files._gathered(iter(small)))) < 200
