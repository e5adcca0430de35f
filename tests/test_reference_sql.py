"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ridelens.plans import dashboard, ingest, planning, requests, streams
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

# Query functions whose name differs from their SQL constant's.
RENAMED = {"read_trips": "read_trips_table"}


def _pairs():
    for module in (dashboard, ingest, planning, requests, streams):
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if not hasattr(module, RENAMED.get(name, name)):
                    continue  # a constant imported for reuse, tested in its own module
                yield pytest.param(getattr(module, RENAMED.get(name, name)), getattr(module, attr), id=name)


@pytest.mark.parametrize("query, sql", list(_pairs()))
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(query(spark, data_dir)), duckdb_rows(data_dir, sql))
