"""Test the load jobs against both database backends, using synthetic valid and malformed files."""

import gzip
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, month

from tests.odd_tables import TIMES, TIMES_HEADER, monthly_file_path, make_trip
from tests.support import assert_rows_equal, collect_rows, write_files
from tripdock.plans import history, lookup, quarantine
from tripdock.plans.explore import explore_and_load
from tripdock.plans.ingest import ingest, load_and_report
from tripdock.plans.load import (
    TRIP_TABLE,
    InvalidFilesError,
    load_month,
    reload_months_strictly,
    resume_month,
)
from tripdock.schema import DROPOFF, PICKUP, POSITION_COLUMNS, TRIP_CSV_SCHEMA
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.changes import rejects_table_name
from tripdock.sinks.database import TableExistsError
from tripdock.sources.monthly import Deliveries
from tripdock.tables import SCHEMAS

A_JANUARY = monthly_file_path("a", "2021-01")
B_JANUARY = monthly_file_path("b", "2021-01")
A_FEBRUARY = monthly_file_path("a", "2021-02")
B_FEBRUARY = monthly_file_path("b", "2021-02")
A_MARCH = monthly_file_path("a", "2021-03")

FILES = {
    A_JANUARY: [
        f"{TIMES_HEADER},total_amount,PULocationID,fee",
        *[f"{TIMES},10,1,2"] * 2,
        "",
        f"{TIMES},5",
    ],
    B_JANUARY: [f"total_amount,PULocationID,{TIMES_HEADER}", f"7,9.0,{TIMES}"],
    A_FEBRUARY: [f"{TIMES_HEADER},total_amount", f"{TIMES},1"],
    B_FEBRUARY: [
        f"{TIMES_HEADER},total_amount,extra,unseen",
        f"{TIMES},2,0",
        f"{TIMES},3,oops",
    ],
    A_MARCH: [TIMES_HEADER],
    A_JANUARY + ".bak": [TIMES_HEADER, TIMES],
}
ZONES = [
    "LocationID,Borough,Zone,service_zone",
    "1,North,Old,N/A",
    '1,North,"Quay, East",Ring',
    '2,"open',
    ",South,Lost",
]
MISNAMED_COLUMN_FILES = {
    A_JANUARY: ["start,end,total_amount", f"{TIMES},1", f"{TIMES},oops"],
    B_JANUARY: [
        f"{TIMES_HEADER},total_amount",
        "03/14/2021 02:30:00,,2",
        f"{TIMES},3",
        '"open',
        "soon,,4",
    ],
}
LENIENT_SCHEMA = replace(
    TRIP_CSV_SCHEMA,
    aliases={"start": PICKUP, "end": DROPOFF},
    time_format="MM/dd/yyyy HH:mm:ss",
)
JANUARY_TOTALS = [
    (A_JANUARY, 0, 10.0),
    (A_JANUARY, 1, 10.0),
    (A_JANUARY, 2, 5.0),
    (B_JANUARY, 0, 7.0),
]


@pytest.fixture
def deliveries(tmp_path):
    return Deliveries(write_files(tmp_path / "trips", FILES))


@pytest.fixture
def zone_file(tmp_path):
    return write_files(tmp_path, {"zones.csv": ZONES}) + "/zones.csv"


@pytest.fixture
def stored_history(spark, database):
    rows = [
        make_trip(A_JANUARY, 0, total_amount=99.0),
        make_trip(A_JANUARY, 7),
        make_trip(A_MARCH, 0),
        *[make_trip(B_FEBRUARY, 0, total_amount=2.0)] * 2,
    ]
    database.create(
        history.HISTORY_TABLE,
        spark.createDataFrame(rows, SCHEMAS["trip_history"]),
        history.FILE_BUCKETS,
    )
    return lambda: database.read(history.HISTORY_TABLE).select(
        *POSITION_COLUMNS, "total_amount"
    )


def test_ingest_writes_both_tables_regardless_of_chunk_size(
    database, deliveries, zone_file
):
    for chunk_size in (100_000, 1):
        summary = ingest(database, deliveries, zone_file, chunk_size=chunk_size)
        assert_rows_equal(
            summary, [("yellow_taxi_data", 4, 21, 59), ("taxi_zones", 3, 4, 3)]
        )
    stored_df = database.read(TRIP_TABLE)
    assert stored_df.dtypes == [
        ("file_path", "string"),
        ("index", "bigint"),
        *TRIP_CSV_SCHEMA.types.items(),
        ("fee", "bigint"),
    ]
    assert_rows_equal(
        stored_df.select("file_path", "index", "total_amount"), JANUARY_TOTALS
    )


def test_load_overwrites_previous_month_and_rejects_invalid_files_entirely(
    database, deliveries, caplog
):
    load_month(database, deliveries, 2021, 1)
    report = load_month(database, deliveries, 2021, 2)
    assert database.read(TRIP_TABLE).columns == [
        "file_path",
        "index",
        *TRIP_CSV_SCHEMA.types,
    ]
    assert_rows_equal(
        database.read(TRIP_TABLE).select("file_path", "total_amount"),
        [(A_FEBRUARY, 1.0)],
    )
    assert_rows_equal(report.refused, [(B_FEBRUARY, 2, 1, "bad_records")])
    assert B_FEBRUARY in caplog.text


def test_failed_loads_leave_table_unchanged(database, deliveries):
    load_month(database, deliveries, 2021, 1)
    with pytest.raises(InvalidFilesError, match=B_FEBRUARY):
        load_month(database, deliveries, 2021, 2, strict=True)
    with pytest.raises(FileNotFoundError):
        load_month(database, deliveries, 2021, 7)
    with pytest.raises(ValueError, match="no month 13"):
        load_month(database, deliveries, 2021, 13)
    assert database.read(TRIP_TABLE).count() == 4
    load_month(database, deliveries, 2021, 7, allow_missing=True)
    assert database.read(TRIP_TABLE).count() == 0


@pytest.mark.parametrize("damage", ["cut_off", "wrong_checksum", "not_gzip"])
def test_corrupt_gzip_is_rejected_and_other_files_load(catalog, deliveries, damage):
    csv_bytes = "\n".join(
        [f"{TIMES_HEADER},extra", *(f"{TIMES},{number}" for number in range(50_000))]
    ).encode()
    compressed = gzip.compress(csv_bytes)
    contents = {
        "cut_off": compressed[:-100],
        "wrong_checksum": compressed[:-8] + bytes(4) + compressed[-4:],
        "not_gzip": csv_bytes,
    }
    Path(deliveries.base, B_JANUARY).write_bytes(contents[damage])
    assert_rows_equal(
        load_month(catalog, deliveries).refused, [(B_JANUARY, 0, 0, "damaged")]
    )
    assert_rows_equal(
        catalog.read(TRIP_TABLE).select("file_path", "index", "total_amount"),
        JANUARY_TOTALS[:3],
    )


def test_strict_load_fails_on_corrupt_file(catalog, deliveries):
    Path(deliveries.base, A_MARCH).write_bytes(b"<html>Try again later</html>")
    with pytest.raises(InvalidFilesError, match="damaged"):
        load_month(catalog, deliveries, 2021, 3, strict=True)
    assert not catalog.exists(TRIP_TABLE)


def test_strict_reloads_report_table_state_after_each_run(catalog, deliveries):
    assert_rows_equal(
        reload_months_strictly(catalog, deliveries),
        [
            ("2021-01", "loaded", 0, 4, "2021-01", 32.0),
            ("2021-02", "failed", 1, 4, "2021-01", 32.0),
            ("2021-03", "loaded", 0, 0, None, None),
        ],
    )


def test_periods_filter_files_not_rows(spark, deliveries):
    scan = deliveries.scan(spark, ["2021-02", "2021-07"])
    assert_rows_equal(
        scan.trips_with_period().select("year", "month", month(PICKUP)), [(2021, 2, 1)]
    )
    assert scan.missing_periods == ["2021-07"]


def test_resume_appends_only_missing_rows(database, deliveries):
    load_month(database, deliveries)
    partial_df = (
        database.read(TRIP_TABLE)
        .filter("`index` = 1")
        .withColumn("attempt", lit(1).cast("bigint"))
    )
    database.replace(TRIP_TABLE, partial_df)
    for attempt in (2, 3):
        resume_month(database, deliveries, attempt=attempt)
        stored_df = database.read(TRIP_TABLE).select("file_path", "index", "attempt")
        assert_rows_equal(
            stored_df,
            [
                (A_JANUARY, 0, 2),
                (A_JANUARY, 1, 1),
                (A_JANUARY, 2, 2),
                (B_JANUARY, 0, 2),
            ],
        )


def test_explore_reports_chunks_and_does_not_overwrite_existing_table(
    database, deliveries
):
    result = explore_and_load(database, deliveries, chunk_sizes=[2])
    assert [row["total_amount"] for row in result.first_rows] == [10, 10, 5, 7]
    assert tuple(result.shape) == (4, 19)
    assert result.types["total_amount"] == ("bigint", "double")
    assert result.types[PICKUP] == ("string", "timestamp_ntz")
    assert result.types["fee"] == ("bigint", None)
    chunks = [
        (2, A_JANUARY, 0, 2, 2, 0, 1),
        (2, A_JANUARY, 1, 1, 1, 2, 2),
        (2, B_JANUARY, 0, 1, 1, 0, 0),
    ]
    assert_rows_equal(result.chunks, chunks)
    with pytest.raises(TableExistsError):
        explore_and_load(database, deliveries)


def test_duplicate_zone_ids_do_not_fan_out_trips(catalog, deliveries, zone_file):
    expected = [
        (1, "North", "Quay, East", 2, 20.0),
        (9, None, None, 1, 7.0),
        (None, None, None, 1, 5.0),
    ]
    assert_rows_equal(load_and_report(catalog, deliveries, zone_file), expected)


def test_refresh_lookup_keeps_duplicate_ids_and_reports_malformed_records(
    database, zone_file
):
    assert_rows_equal(lookup.refresh_lookup(database, zone_file), [(2, '2,"open')])
    expected = [
        (1, "North", "Old", None),
        (1, "North", "Quay, East", "Ring"),
        (None, "South", "Lost", None),
    ]
    assert_rows_equal(
        lookup.normalize_zone_columns(database.read(lookup.ZONE_TABLE)), expected
    )


def test_zone_columns_with_mismatched_name_or_type_are_null(catalog, tmp_path):
    contents = {
        "odd.csv": ["zone,LocationID,Borough,Zone", "lower,1.0,7,upper"],
        "blank.csv": [""],
    }
    folder = write_files(tmp_path, contents)
    lookup.refresh_lookup(catalog, f"{folder}/odd.csv")
    with pytest.raises(ValueError, match="no usable header"):
        lookup.refresh_lookup(catalog, f"{folder}/blank.csv")
    assert_rows_equal(
        lookup.normalize_zone_columns(catalog.read(lookup.ZONE_TABLE)),
        [(None, None, "upper", None)],
    )


def test_merge_lookup_keeps_retired_zones(spark, database, zone_file):
    existing_rows = [(1, "North", "Old", None), (5, "West", "Gone", None)]
    database.create(
        lookup.LOOKUP_TABLE,
        spark.createDataFrame(existing_rows, SCHEMAS["zone_lookup"]),
    )
    for action in ("changed", "unchanged"):
        merged_df = lookup.merge_lookup(database, zone_file)
        assert_rows_equal(
            merged_df.select("locationid", "action"), [(1, action), (5, "retired")]
        )
    assert_rows_equal(
        database.read(lookup.LOOKUP_TABLE),
        [(1, "North", "Quay, East", "Ring"), existing_rows[1]],
    )


def test_backfill_replaces_rows_only_for_valid_source_files(
    database, deliveries, stored_history
):
    first_run = history.backfill(database, deliveries)
    expected_loaded = [
        (A_JANUARY, "replaced"),
        (A_MARCH, "replaced"),
        (B_JANUARY, "added"),
        (A_FEBRUARY, "added"),
    ]
    assert_rows_equal(first_run.loaded, expected_loaded)
    expected = [
        *JANUARY_TOTALS,
        (A_FEBRUARY, 0, 1.0),
        (B_FEBRUARY, 0, 2.0),
        (B_FEBRUARY, 0, 2.0),
    ]
    assert_rows_equal(stored_history(), expected)
    history.backfill(database, deliveries)
    assert_rows_equal(stored_history(), expected)


def test_merge_applies_change_log_idempotently(database, deliveries, stored_history):
    changes = history.merge_republished_files(database, deliveries)
    assert_rows_equal(
        changes.select(*POSITION_COLUMNS, "action", "changed_columns"),
        [
            (A_JANUARY, 0, "update", 4),
            (A_JANUARY, 1, "insert", None),
            (A_JANUARY, 2, "insert", None),
            (A_JANUARY, 7, "delete", None),
            (A_MARCH, 0, "delete", None),
        ],
    )
    assert history.merge_republished_files(database, deliveries).isEmpty()
    assert_rows_equal(
        stored_history(),
        [*JANUARY_TOTALS[:3], (B_FEBRUARY, 0, 2.0), (B_FEBRUARY, 0, 2.0)],
    )


def test_deduplicate_table_is_idempotent(database, stored_history):
    for max_copies in (2, 1):
        assert (
            max(
                row["copies"]
                for row in collect_rows(history.deduplicate_table(database))
            )
            == max_copies
        )
        assert stored_history().count() == 4


def test_deduplicate_and_resume_work_without_broadcast_joins(
    catalog, deliveries, no_broadcasts
):
    history.backfill(catalog, deliveries, periods=["2021-01"])
    catalog.append(
        history.HISTORY_TABLE,
        catalog.read(history.HISTORY_TABLE).filter("row_index = 1"),
    )
    assert_rows_equal(
        history.deduplicate_table(catalog).select(*POSITION_COLUMNS, "total_amount"),
        JANUARY_TOTALS,
    )
    for _ in range(2):
        resume_month(catalog, deliveries)
    assert_rows_equal(
        catalog.read(TRIP_TABLE).select("file_path", "index", "total_amount"),
        JANUARY_TOTALS,
    )


def test_deduplicate_table_rewrites_only_files_with_duplicates(spark, catalog):
    rows = [
        make_trip(A_JANUARY, 0),
        make_trip(A_MARCH, 0, extra=-0.0),
        make_trip(A_MARCH, 0, extra=-0.0),
        make_trip(A_MARCH, 1),
    ]
    catalog.create(
        "trips",
        spark.createDataFrame(rows, SCHEMAS["trip_history"]),
        history.FILE_BUCKETS,
    )
    files_before = set(catalog.read("trips").inputFiles())
    deduplicated_df = history.deduplicate_table(catalog, "trips").selectExpr(
        *POSITION_COLUMNS, "string(extra)", "copies"
    )
    assert_rows_equal(
        deduplicated_df,
        [(A_JANUARY, 0, None, 1), (A_MARCH, 0, "-0.0", 2), (A_MARCH, 1, None, 1)],
    )
    (unchanged_file,) = files_before & set(catalog.read("trips").inputFiles())
    assert "2021-01" in unchanged_file


def test_quarantine_load_keeps_valid_records_from_invalid_file(database, deliveries):
    for _ in range(2):
        assert (
            quarantine.load_with_quarantine(database, deliveries, "trips").count() == 7
        )
    quarantined_row = (
        B_FEBRUARY,
        1,
        "invalid_value",
        f"{TIMES},3,oops",
        FILES[B_FEBRUARY][0],
    )
    assert_rows_equal(database.read(quarantine.QUARANTINE_TABLE), [quarantined_row])
    expected = [*JANUARY_TOTALS, (A_FEBRUARY, 0, 1.0), (B_FEBRUARY, 0, 2.0)]
    assert_rows_equal(
        database.read("trips").select(*POSITION_COLUMNS, "total_amount"), expected
    )


def test_release_quarantine_is_idempotent_after_interruption(database, tmp_path):
    quarantine.load_with_quarantine(
        database,
        Deliveries(write_files(tmp_path / "trips", MISNAMED_COLUMN_FILES)),
        "trips",
        "held",
    )
    database.create("still_held", database.read("held"))
    released_rows = [
        (A_JANUARY, 0, datetime(2021, 1, 5, 10)),
        (B_JANUARY, 0, datetime(2021, 3, 14, 2, 30)),
    ]
    for quarantine_table in ("held", "still_held"):
        assert_rows_equal(
            quarantine.release_quarantine(
                database, LENIENT_SCHEMA, "trips", quarantine_table
            ).select(*POSITION_COLUMNS, PICKUP),
            released_rows,
        )
        assert_rows_equal(
            database.read(quarantine_table).select(*POSITION_COLUMNS),
            [(A_JANUARY, 1), (B_JANUARY, 2), (B_JANUARY, 3)],
        )
        assert_rows_equal(
            database.read("trips").select("total_amount"), [(1.0,), (2.0,), (3.0,)]
        )


def test_source_scan_accepts_lenient_schema(spark, tmp_path):
    scan = Deliveries(
        write_files(tmp_path, MISNAMED_COLUMN_FILES), schema=LENIENT_SCHEMA
    ).scan(spark)
    assert_rows_equal(
        scan.files, [(A_JANUARY, 2, 1, "bad_records"), (B_JANUARY, 4, 2, "bad_records")]
    )


def test_merge_and_deduplicate_are_atomic_when_any_step_fails(
    spark, catalog, tmp_path, monkeypatch
):
    long_path = monthly_file_path("é" * 120, "2021-01")
    source = Deliveries(
        write_files(
            tmp_path / "trips",
            {long_path: [TIMES_HEADER, TIMES], A_MARCH: [TIMES_HEADER]},
        )
    )
    existing_rows = [
        make_trip(long_path, 0),
        make_trip(A_MARCH, 0),
        *[make_trip(B_JANUARY, 0)] * 2,
    ]
    catalog.create(
        history.HISTORY_TABLE,
        spark.createDataFrame(existing_rows, SCHEMAS["trip_history"]),
        history.FILE_BUCKETS,
    )

    def simulate_crash(*_):
        raise SystemError("crash")

    for step in ("_sweep", "_write", "_record"):
        with monkeypatch.context() as patch:
            patch.setattr(CatalogDatabase, step, simulate_crash)
            with pytest.raises(SystemError):
                history.merge_republished_files(catalog, source)
            with pytest.raises(SystemError):
                history.deduplicate_table(catalog)
        assert_rows_equal(catalog.read(history.HISTORY_TABLE), existing_rows)
    changes = history.merge_republished_files(catalog, source)
    assert_rows_equal(
        changes.select("file_path", "action"),
        [(long_path, "update"), (A_MARCH, "delete")],
    )
    assert_rows_equal(
        history.deduplicate_table(catalog).select("file_path", "copies"),
        [(long_path, 1), (B_JANUARY, 2)],
    )


def test_all_rejects_are_persisted(catalog, tmp_path):
    files = {
        monthly_file_path(f"fleet {number}", "2021-01"): ["no times"]
        for number in range(25)
    }
    folder = write_files(
        tmp_path / "input", files | {"zones.csv": [ZONES[0], *[",Lost"] * 25]}
    )
    ingest(catalog, Deliveries(folder), f"{folder}/zones.csv")
    assert_rows_equal(
        catalog.read(rejects_table_name(TRIP_TABLE)).select("file_path"),
        [(path,) for path in files],
    )
    lookup.merge_lookup(catalog, f"{folder}/zones.csv")
    assert catalog.read(rejects_table_name(lookup.LOOKUP_TABLE)).count() == 25


def test_reads_multiline_fields_from_flat_and_nested_directories(spark, tmp_path):
    top_level_path = A_JANUARY.removeprefix("a/")
    nested_path = monthly_file_path("a/b", "2021-01")
    lines = [f"{TIMES_HEADER},store_and_fwd_flag", f'{TIMES},"two', 'lines"']
    base = write_files(
        tmp_path,
        dict.fromkeys(
            [top_level_path, nested_path, A_JANUARY, A_MARCH, f"old_{top_level_path}"],
            lines,
        ),
    )
    for fleets, paths in (
        ([], [top_level_path, nested_path, A_JANUARY]),
        (["", "a/b", "absent"], [top_level_path, nested_path]),
    ):
        trips = (
            Deliveries(base, fleets, any_depth=True, multiline=True)
            .scan(spark, ["2021-01"])
            .trips()
        )
        assert_rows_equal(
            trips.select("file_path", "store_and_fwd_flag"),
            [(path, "two\nlines") for path in paths],
        )
