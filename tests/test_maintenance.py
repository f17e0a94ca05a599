"""Test compaction, export and publishing of stored trips, using synthetic data."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import functions as F

from tests.odd_tables import TIMES, TIMES_HEADER, monthly_file_path, make_trip
from tests.support import assert_rows_equal, write_files
from tripdock.plans.compact import compact, with_data_file
from tripdock.plans.publish import publish_clean_trips, read_published_trips
from tripdock.plans.unload import get_latest_export, unload_monthly_files
from tripdock.schema import DROPOFF, PICKUP, POSITION_COLUMNS
from tripdock.session import create_local_dataframe
from tripdock.sources.monthly import Deliveries
from tripdock.tables import SCHEMAS

HISTORY_SCHEMA = SCHEMAS["trip_history"]
A = monthly_file_path("a", "2021-01")
B = monthly_file_path("b", "2021-01")
START = datetime(2021, 1, 5, 10)


def test_compact_rewrites_fragmented_partitions_into_bounded_non_overlapping_files(
    spark, catalog
):
    pickups = (
        [None] * 25
        + [START] * 30
        + [START + timedelta(minutes=7 * (step % 13)) for step in range(1, 41)]
    )
    rows = [
        (*make_trip(A, index // 2, **{PICKUP: pickup}), "untidy")
        for index, pickup in enumerate(pickups)
    ]
    rows.append((*make_trip(B, 0), "tidy"))
    catalog.create(
        "t",
        create_local_dataframe(
            spark, rows, f"{HISTORY_SCHEMA}, period string"
        ).repartition(4),
        "period",
    )
    assert_rows_equal(
        compact(catalog, "t", limit=20), [("untidy", 4, 5, True), ("tidy", 1, 1, False)]
    )
    assert_rows_equal(catalog.read("t"), rows)

    file_stats = (
        with_data_file(catalog.read("t"))
        .filter("period = 'untidy'")
        .groupBy("data_file")
    )
    file_stats = (
        file_stats.agg(F.min(PICKUP), F.max(PICKUP), F.count("*"))
        .drop("data_file")
        .collect()
    )
    assert max(count for *_, count in file_stats) == 20
    assert all(
        previous[1] <= current[0]
        for previous, current in pairwise(
            sorted(stats for stats in file_stats if stats[0])
        )
    )
    files_before = set(catalog.read("t").inputFiles())
    compact(catalog, "t", limit=20)
    assert set(catalog.read("t").inputFiles()) == files_before


def test_unload_round_trips_rows_and_replaces_previous_export(spark, catalog, tmp_path):
    edge_values = {
        PICKUP: datetime(2021, 3, 14, 2, 30, 0, 1),
        "extra": 0.1 + 0.2,
        "mta_tax": 1e300,
        "vendorid": 2**53 + 1,
    }
    flags = [' y "q",\r\n\n', '"', "NA"]
    rows = [
        make_trip(A, 10 * index, store_and_fwd_flag=flag, **edge_values)
        for index, flag in enumerate(flags)
    ]
    location = str(tmp_path / "exports")
    for stored_rows in (
        [make_trip(B, 0)],
        [
            *rows,
            rows[0],
            make_trip(A, 99),
            make_trip(A, 100),
            make_trip("stray.csv", 0),
        ],
    ):
        catalog.replace("t", create_local_dataframe(spark, stored_rows, HISTORY_SCHEMA))
        result = unload_monthly_files(catalog, "t", location)
    assert_rows_equal(result.strays, [("stray.csv", 1)])
    expected = [
        make_trip(A, index, store_and_fwd_flag=flag, **edge_values)
        for index, flag in enumerate([*flags[:2], None])
    ]
    assert sorted(get_latest_export(spark, location).scan(spark).trips().collect()) == [
        *expected,
        make_trip(A, 3),
        make_trip(A, 4),
    ]


def test_publish_assigns_first_matching_status_to_each_trip(spark, catalog, tmp_path):
    base_values = {
        PICKUP: START,
        DROPOFF: START + timedelta(minutes=20),
        "pulocationid": 1,
    }
    status_by_trip = {
        make_trip(B, 0, total_amount=5.0, **base_values): "duplicate",
        make_trip(B, 1, total_amount=-5.0, **base_values): "refund",
        make_trip(B, 2, total_amount=-5.0, **base_values): "duplicate",
        make_trip(B, 3, total_amount=5.0, extra=1.0, **base_values): "clean",
        make_trip(B, 4, **base_values | {DROPOFF: START}): "bad_time",
        make_trip(B, 5): "bad_time",
    }
    history = create_local_dataframe(
        spark, [*status_by_trip, *status_by_trip, make_trip(A, 7)], HISTORY_SCHEMA
    )
    files = {
        A: [f"{TIMES_HEADER},total_amount,PULocationID", f"{TIMES},5,1"],
        B: ["unsound"],
    }
    zones = create_local_dataframe(
        spark, [(1, "North", "Quay", None)], SCHEMAS["zone_lookup"]
    )
    result = publish_clean_trips(
        catalog, history, Deliveries(write_files(tmp_path / "trips", files)), zones
    )
    expected = [
        (*row[:2], status, "Quay" if status == "clean" else None)
        for row, status in status_by_trip.items()
    ]
    published_df = read_published_trips(catalog).select(
        *POSITION_COLUMNS, "status", "pickup_zone"
    )
    assert_rows_equal(published_df, [*expected, (A, 0, "cancelled", None)])
    assert result.trips_by_status == {
        "duplicate": 2,
        "refund": 1,
        "cancelled": 1,
        "clean": 1,
        "bad_time": 2,
    }


def test_publish_and_republish_preserve_nulls_and_zeros(spark, catalog, tmp_path):
    times = {PICKUP: START, DROPOFF: START + timedelta(minutes=5)}
    stored_rows = [
        *[make_trip(B, 0, **times)] * 3,
        make_trip(B, 1, total_amount=1.0, extra=-0.0, **times),
        make_trip(B, 2, total_amount=-2.0, **times),
        make_trip(B, 3, total_amount=0.0, **times),
        make_trip(B, 4, total_amount=-0.0, **times),
        make_trip(B, 5),
        make_trip(B, 6),
        make_trip(B, 7, vendorid=1, **times),
        *[make_trip(None, None, vendorid=2, **times)] * 2,
    ]
    files = {
        A: [f"{TIMES_HEADER},total_amount,extra", f"{TIMES},-3,-0.0", f"{TIMES},4,-0.0"]
    }
    source = Deliveries(write_files(tmp_path / "trips", files))
    history = create_local_dataframe(spark, stored_rows, HISTORY_SCHEMA)
    zones = create_local_dataframe(spark, [], SCHEMAS["zone_lookup"])
    statuses = [
        "clean",
        "clean",
        "refund",
        "clean",
        "duplicate",
        "bad_time",
        "duplicate",
        "clean",
    ]
    expected = [
        (B, index, status, "0.0" if index == 1 else None)
        for index, status in enumerate(statuses)
    ]
    expected += [
        (None, None, "clean", None),
        (A, 0, "refund", "-0.0"),
        (A, 1, "clean", "-0.0"),
    ]
    for _ in range(2):
        result = publish_clean_trips(catalog, history, source, zones)
        history = read_published_trips(catalog)
        assert_rows_equal(
            history.selectExpr(*POSITION_COLUMNS, "status", "string(extra)"), expected
        )
        assert result.trips_by_status == {
            "clean": 6,
            "refund": 2,
            "duplicate": 2,
            "bad_time": 1,
        }


def test_publish_with_no_trips_returns_empty_status_counts(
    spark, catalog, tmp_path, no_broadcasts
):
    source = Deliveries(write_files(tmp_path / "trips", {A: [TIMES_HEADER]}))
    history = create_local_dataframe(spark, [make_trip(A, 0)], HISTORY_SCHEMA)
    zones = create_local_dataframe(spark, [], SCHEMAS["zone_lookup"])
    assert publish_clean_trips(catalog, history, source, zones).trips_by_status == {}
    assert read_published_trips(catalog).isEmpty()
