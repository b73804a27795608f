"""Document quality from supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed to buckets,
each with a learned vector. A document is the average of its buckets' vectors,
and a softmax over a linear layer gives the probability of each label. The model is
trained by stochastic gradient descent in numpy on a bounded sample of labelled
documents. As averaging and the layer are both linear, scoring needs one number
per bucket: its vector's share in the difference of the two outputs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pitlake.llm.common import ship_with_tasks

ship_with_tasks(__name__)

BUCKET_BITS, DIMENSIONS = 17, 10
CHAR_NGRAMS = (3, 4, 5)
# Bytes hashed at once; longer texts are taken in pieces, which bounds memory.
PIECE_BYTES = 1 << 20
# Bound on the training sample: rows, and characters of all their texts.
SAMPLE_ROWS, SAMPLE_CHARS = 4_000, 24_000_000


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Hashes to bucket numbers."""
    return ((hashes * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


def _piece_buckets(data: bytes) -> list[np.ndarray]:
    chars = np.frombuffer(data, np.uint8).astype(np.uint32)
    found, rolling = [], chars.copy()
    for n in range(2, max(CHAR_NGRAMS) + 1):
        if len(rolling) < 2:
            break
        rolling = rolling[:-1] * np.uint32(16777619) + chars[n - 1 :]
        if n in CHAR_NGRAMS:
            found.append(_spread(rolling + np.uint32(n)))
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if len(starts):
        begins = np.append(0, starts)
        place = np.arange(len(chars)) - np.repeat(begins, np.diff(np.append(begins, len(chars))))
        powers = np.cumprod(np.full(64, 2246822519, np.uint32), dtype=np.uint32)
        words = np.add.reduceat(np.where(space, np.uint32(0), (chars + np.uint32(1)) * powers[place & 63]), starts, dtype=np.uint32)
        found.append(_spread(words + np.uint32(7)))
        # The hash of a pair is its words' exclusive or: a word that repeats at once has one bucket, whatever the word.
        found.append(_spread((words[1:] ^ words[:-1]) + np.uint32(11)))
    return found


def text_buckets(text: bytes | None):
    """Bucket numbers of a text, piece by piece. Every text has the bucket 0 once, so an empty one has a score too."""
    yield np.zeros(1, np.int32)
    text = text or b""
    at = 0
    while at < len(text):
        end = at + PIECE_BYTES
        if end < len(text):
            end = max(text.rfind(b" ", at, end), text.rfind(b"\n", at, end)) + 1 or end
        yield from _piece_buckets(text[at:end])
        at = end


def train(texts: list[str | None], labels: list[int], epochs: int = 8, rate: float = 2.0, seed: int = 1) -> np.ndarray:
    """Learn from labelled texts (0 or 1); returns each bucket's share in the log-odds of label 1."""
    size = 1 << BUCKET_BITS
    features = []
    for text in texts:
        counts = np.bincount(np.concatenate(list(text_buckets((text or "").encode("utf-8", "replace")))), minlength=size)
        used = np.flatnonzero(counts).astype(np.int32)
        features.append((used, (counts[used] / counts.sum()).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (size, DIMENSIONS)).astype(np.float32)
    output = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (2, DIMENSIONS)).astype(np.float32)
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for k in random.permutation(len(texts)):
            used, share = features[k]
            document = share @ vectors[used]
            logits = output @ document
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            step = rate * (1 - done / steps)
            back = error @ output
            output -= step * np.outer(error, document)
            # A bucket's own gradient shrinks with the text's length; scaling by its share of the largest keeps long texts useful.
            vectors[used] -= step * np.outer(share / share.max(), back) * np.float32(0.1)
            done += 1
    return vectors @ (output[1] - output[0])


def score(text: bytes | None, weights: np.ndarray) -> float:
    """Probability of label 1."""
    total, n = 0.0, 0
    for buckets in text_buckets(text):
        total += float(weights[buckets].sum(dtype=np.float64))
        n += len(buckets)
    return float(1 / (1 + np.exp(-total / n)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> np.ndarray:
    """Train on at most ``rows`` labelled documents with at most ``chars`` characters together.

    The sample takes rows in the order of a hash of the id. Texts of more than a tenth of ``chars`` are left out, so that no single one
    fills it; they are scored like all others. ``labels`` has ``doc_id`` and a column of
    0 and 1; null labels are left out. Without any labelled document all weights are 0 and every score is 0.5.
    """
    chosen = labels.where(f"{label} in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(rows))  # at most `rows` small rows
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, F.col("doc_id") == F.col("labelled_id"))
    found = found.where(F.length("text") <= chars // 10).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows)
    texts, marks, left = [], [], chars
    for text, mark in found.select("text", "label").toLocalIterator():
        left -= len(text)
        if left < 0:
            break
        texts.append(text)
        marks.append(mark)
    return train(texts, marks) if texts else np.zeros(1 << BUCKET_BITS, np.float32)


def with_quality(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 of each ``text`` in column ``name``, which must be new."""
    if name in docs.columns:
        raise ValueError(f"docs already has a column {name}")
    weights = weights.astype(np.float32)

    def batches(parts):
        for part in parts:
            scores = [score(t.as_py(), weights) for t in part.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, name])

    return docs.mapInArrow(batches, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
