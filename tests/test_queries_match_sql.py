"""Every query with expected-result SQL returns exactly what the SQL returns.

Each ``keyflow/plans/<name>.sql`` states the result of the query ``<name>``;
DuckDB runs it over the same Parquet tables.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from keyflow.plans import encoding, feed, frequency, listings, membership, modeling, records
from tests.compare import diff, duckdb_rows

PLANS = Path(records.__file__).resolve().parent
SQL = sorted(PLANS.glob("*.sql"))
MODULES = [records, encoding, feed, frequency, listings, membership, modeling]


def query_named(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("sql_file", SQL, ids=[p.stem for p in SQL])
@pytest.mark.parametrize("which", ["smoke_folder", "odd_folder"])
def test_query_matches_sql(spark, request, sql_file, which):
    folder = request.getfixturevalue(which)
    df = query_named(sql_file.stem)(spark, folder)
    cols, expected = duckdb_rows(folder, sql_file.read_text())
    assert list(df.columns) == list(cols)
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
