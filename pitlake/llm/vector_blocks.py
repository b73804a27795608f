"""Vectors in blocks, so that a set of queries meets all rows one block at a time.

A search that must look at every row for every query is cheap as matrix products, but not as a
join of single rows. Rows are therefore packed: one row of a block table holds some thousand
ids and vectors, and what an index keeps about them, as little-endian arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.common import ship_with_tasks
from pitlake.session import materialize

ship_with_tasks(__name__)

BLOCK_ROWS, QUERY_ROWS = 1 << 14, 128
Arrays = dict[str, np.ndarray]


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles; short ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def packed(rows: DataFrame, count: int, width: int, block_rows: int, describe: Callable[[Arrays], Arrays]) -> DataFrame:
    """Blocks of at most ``block_rows`` of the ``count`` rows, written to the shared checkpoint folder.

    ``rows`` has a column ``vector`` and columns of longs. ``describe`` gets a block's arrays by column and returns
    those to keep; a block table has a binary column for each, in the order of their names.
    """
    numbers = [c for c in rows.columns if c != "vector"]

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        arrays = {c: table.column(c).to_numpy() for c in numbers}
        vectors = [matrix(chunk, width) for chunk in table.column("vector").chunks]
        kept = describe(arrays | {"vector": np.concatenate(vectors)})
        return pa.RecordBatch.from_pydict({c: [np.ascontiguousarray(kept[c]).tobytes()] for c in sorted(kept)})

    def blocks(parts):
        held, n = [], 0
        for part in parts:
            while n + part.num_rows >= block_rows:
                yield block([*held, part.slice(0, block_rows - n)])
                part, held, n = part.slice(block_rows - n), [], 0
            if part.num_rows:
                held, n = [*held, part], n + part.num_rows
        if held:
            yield block(held)

    empty = describe({c: np.zeros(0, np.int64) for c in numbers} | {"vector": np.zeros((0, width))})
    schema = ", ".join(f"`{c}` binary" for c in sorted(empty))
    spread = rows.repartition(max(1, -(-count // block_rows)))
    return materialize(spread.mapInArrow(blocks, schema))


def each_against_all(queries: DataFrame, blocks: DataFrame, compare: Callable[[dict, dict], Arrays], schema: str) -> DataFrame:
    """``compare(query block, block)`` for every pair of blocks; it returns columns of ``schema``.

    This is a stated set of queries against all rows; each machine holds two blocks at a time.
    """
    mine, theirs = queries.columns, blocks.columns

    def pairs(parts):
        for part in parts:
            for k in range(part.num_rows):
                values = [column[k].as_buffer() for column in part.columns]
                found = compare(dict(zip(mine, values)), dict(zip(theirs, values[len(mine) :])))
                yield pa.RecordBatch.from_pydict(found)

    renamed = blocks.toDF(*[f"row_{c}" for c in theirs])
    return queries.crossJoin(renamed).mapInArrow(pairs, schema)
