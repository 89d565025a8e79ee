"""Each job that has a stored SQL statement returns exactly the rows DuckDB computes.

Runs at two scales: the smallest set, and the small set of odd rows (nulls,
repeated rows and repeated keys) when it is present.
"""

from __future__ import annotations

import os

import pytest

from rollcall.plans.catalog import QUERIES, stored_sql
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, table_dir

WITH_SQL = sorted(n for n in QUERIES if stored_sql(n) is not None)
SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(table_dir(s))]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_stored_sql(spark, scale, name):
    d = table_dir(scale)
    df = QUERIES[name](spark, d)
    want = rows_of_duck(duck_for(d), stored_sql(name))
    got = rows_of_spark(df)
    assert_same_rows(got, want, f"{name} at {scale}")


@pytest.mark.parametrize("name", WITH_SQL)
def test_column_names_match(spark, name):
    d = table_dir("sf0.001")
    df = QUERIES[name](spark, d)
    rel = duck_for(d).sql(stored_sql(name))
    assert df.columns == list(rel.columns)
