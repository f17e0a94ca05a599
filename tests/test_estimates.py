"""Tests that sketch estimates stay within their error bounds of the exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql.functions import expr, lit

from tests.support import collect_rows, read_table_rows
from tripdock.audits.profiles import ALL_PERIODS, AMOUNT_COLUMNS
from tripdock.audits.queries import approx_amount_quantiles, approx_column_distincts
from tripdock.reports.routes import frequent_routes
from tripdock.schema import ROUTE_COLUMNS, TRIP_COLUMNS
from tripdock.tables import read_table


def values_by_period(data_dir: str) -> dict[tuple[str, str], list]:
    values = defaultdict(list)
    for row in read_table_rows(data_dir, "trip_history"):
        if match := re.fullmatch(
            r"[^/]+/yellow_tripdata_([0-9]{4}-(?:0[1-9]|1[0-2]))\.csv\.gz",
            row["file_path"],
        ):
            period = match[1]
            for name in TRIP_COLUMNS:
                values[period, name] += [] if row[name] is None else [row[name]]
    return values


def check_frequent_routes(trips_df):
    exact_counts = Counter(
        tuple(row.values())
        for row in collect_rows(trips_df.select(*ROUTE_COLUMNS).dropna())
    )
    total = exact_counts.total()
    actual_rows = frequent_routes(trips_df).collect()
    estimates = {row[:2]: row["trips_estimate"] for row in actual_rows}
    assert len(estimates) == len(actual_rows) > 0
    assert {row["total_trips"] for row in actual_rows} == {total}
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert exact_counts[route] >= 0.001 * total
        assert abs(estimate - exact_counts[route]) <= 0.0005 * total


def test_distinct_estimates(spark, data_dir):
    distinct_values = defaultdict(set)
    for (period, name), values in values_by_period(data_dir).items():
        distinct_values[period, name].update(values)
        distinct_values[ALL_PERIODS, name].update(values)
    estimates = {
        row[:2]: row["distinct_estimate"]
        for row in approx_column_distincts(spark, data_dir).collect()
    }
    assert estimates.keys() == distinct_values.keys()
    for key, values in distinct_values.items():
        assert abs(estimates[key] - len(values)) <= (
            max(2, 0.05 * len(values)) if values else 0
        )


def test_quantile_estimates(spark, data_dir):
    sorted_values = {
        key: sorted(values)
        for key, values in values_by_period(data_dir).items()
        if key[1] in AMOUNT_COLUMNS
    }
    actual_rows = approx_amount_quantiles(spark, data_dir).collect()
    assert len(actual_rows) == 5 * sum(
        bool(values) for values in sorted_values.values()
    )
    for period, name, percentile, count, estimate in actual_rows:
        values, rank_tolerance = sorted_values[period, name], 0.002 * count + 1
        assert count == len(values)
        assert estimate in values
        assert (
            bisect_left(values, estimate) + 1 - rank_tolerance
            <= percentile * count / 100
        )
        assert (
            bisect_right(values, estimate) + rank_tolerance >= percentile * count / 100
        )


def test_frequent_routes(spark, data_dir):
    check_frequent_routes(read_table(spark, data_dir, "trip_history"))


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    zone = expr("if(id % 2 = 0, -id, bigint(sqrt(pmod(hash(id), 90000))))")
    check_frequent_routes(
        spark.range(300_000).select(
            zone.alias(ROUTE_COLUMNS[0]), lit(1).alias(ROUTE_COLUMNS[1])
        )
    )
