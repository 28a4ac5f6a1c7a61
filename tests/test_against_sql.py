"""Every result with reference SQL matches it on the sample tables and the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from roadflow import jobs
from roadflow.plans import sql as reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, name, table_set):
    folder = tables(table_set)
    df = getattr(jobs, name)(spark, folder)
    columns, expected = duckdb_rows(reference_sql.text(name), folder)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, f"{name}@{table_set}")
