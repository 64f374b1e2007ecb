"""Test queries that have a SQL equivalent against DuckDB, using the full-size dictionary."""

import duckdb
import pytest

from termlink.queries import (
    dictionary_sql,
    intake_sql,
    reports_sql,
    runs_sql,
    steps_sql,
    text_sql,
)
from termlink.queries.registry import available_queries
from termlink.sources.schemas import INPUT_SCHEMAS
from tests.helpers import assert_same_rows

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        intake_sql,
        dictionary_sql,
        text_sql,
        steps_sql,
        runs_sql,
        reports_sql,
    )
    for name in available_queries()
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def database(data_root):
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.read_parquet(
            str(data_root / "sf0.001" / f"{table}.parquet")
        ).create_view(table)
    return connection


@pytest.mark.filterwarnings(
    "ignore::termlink.reports.dictionary_quality.DuplicateNameWarning"
)
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_root, database, name):
    actual = available_queries()[name](spark, str(data_root / "sf0.001"))
    expected = database.sql(REFERENCE_SQL[name])
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
