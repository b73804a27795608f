"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from pitlake.plans import queries as q
from pitlake.plans.oracles import ORACLE_SQL
from tests.compare import assert_same_rows, duckdb_rows

BATCH_QUERIES = sorted(n for n in ORACLE_SQL if hasattr(q, n))


@pytest.mark.parametrize("name", BATCH_QUERIES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    import os

    data_dir = os.path.join(data_root, folder)
    df = getattr(q, name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(data_dir, ORACLE_SQL[name])
    assert_same_rows(rows, df.columns, cols, expected)
