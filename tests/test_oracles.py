"""Each query with reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import os

import pytest

from rillbill import jobs
from rillbill.plans import oracles
from tests.compare import assert_same_rows

# Streaming queries are compared in their own tests, which feed them arriving files.
NAMES = sorted(n for n, p in oracles.sql_files().items() if p.parent.parent.name == "plans")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    tables_dir = f"{data_dir}/{folder}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, oracles.sql_for(name))
