"""Tests that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from collections.abc import Callable

import pytest

from tests.support import (
    assert_rows_equal,
    has_sql_definition,
    get_query_package,
    list_queries,
    run_sql,
)
from tripdock.audits import queries as audits
from tripdock.definitions import load_sql_definition
from tripdock.models import queries as models
from tripdock.plans import queries as exports
from tripdock.reports import queries as reports
from tripdock.schema import TRIP_COLUMNS
from tripdock.sources import queries as sources

QUERIES = [
    query
    for module in (sources, exports, audits, reports, models)
    for query in list_queries(module)
]
QUERIES_WITH_SQL = [query for query in QUERIES if has_sql_definition(query)]
QUERIES_WITH_LOOKUPS = [
    audits.file_validation_report,
    audits.load_reconciliation,
    audits.orphan_zone_ids,
    audits.fare_outliers,
    audits.duplicate_trips,
    audits.refund_matching,
    audits.resent_trip_groups,
    reports.trips_with_zones,
    reports.longest_trip_per_day,
    reports.stratified_trip_sample,
]


def expected_rows(query: Callable, data_dir: str) -> list[dict]:
    return run_sql(
        data_dir, load_sql_definition(get_query_package(query), query.__name__)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_dir, query):
    expected = expected_rows(query, data_dir)
    assert expected
    assert_rows_equal(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUPS)
def test_query_matches_sql_definition_without_broadcast_joins(
    spark, odd_dir, no_broadcasts, query
):
    assert_rows_equal(query(spark, odd_dir), expected_rows(query, odd_dir))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows_except_column_profiles(spark, empty_dir, query):
    is_profile = query in (audits.column_profile, audits.approx_column_distincts)
    assert len(query(spark, empty_dir).collect()) == (
        len(TRIP_COLUMNS) if is_profile else 0
    )
