"""Tests that streaming results are unaffected by batch boundaries or by a batch being replayed after a crash."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import TIMES, TIMES_HEADER, monthly_file_path, make_trip
from tests.support import assert_rows_equal, write_files
from tripdock.schema import PICKUP, POSITION_COLUMNS, TRIP_CSV_SCHEMA
from tripdock.sinks.changes import rejects_table_name
from tripdock.sinks.growing import EvolvingTable
from tripdock.sources.monthly import Deliveries
from tripdock.storage import Folder
from tripdock.streaming import summaries
from tripdock.streaming.distinct import store_distinct_trips, deduplicate_stream
from tripdock.streaming.downloads import (
    STATUS_COLUMNS,
    keep_download_status,
    keep_latest_editions,
)
from tripdock.streaming.load import load_arriving_files
from tripdock.streaming.runner import StreamRun, read_parquet_stream
from tripdock.tables import SCHEMAS
from tripdock.workspace import get_shared_folder

# This hour doesn't exist in the session's time zone.
DST_GAP_START = datetime(2021, 3, 14, 2)
FAR_FUTURE_TIME = datetime(2029, 1, 1)


def make_timestamp(minutes: float) -> datetime:
    return DST_GAP_START + timedelta(minutes=minutes)


def make_trip_event(
    row_index: int,
    pickup: datetime | None,
    zone: int | None = 1,
    total: float | None = None,
) -> tuple:
    return make_trip(
        "file", row_index, **{PICKUP: pickup}, pulocationid=zone, total_amount=total
    )


def delete_last_commit(run: StreamRun) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(run.checkpoint, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def feed(spark, tmp_path, run):
    """Return a helper that runs a job once per batch of rows, then once more to replay the last batch."""

    def run_batches(
        start_query: Callable, *batches: list[tuple], table: str = "trip_history"
    ) -> None:
        input_dir = str(tmp_path / "inbox")
        for rows in batches:
            spark.createDataFrame(rows, SCHEMAS[table]).coalesce(2).write.parquet(
                input_dir, mode="append"
            )
            start_query(
                read_parquet_stream(spark, input_dir, SCHEMAS[table])
            ).awaitTermination()
        delete_last_commit(run)
        replay_query = start_query(
            read_parquet_stream(spark, input_dir, SCHEMAS[table])
        )
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0]["batchId"] == len(batches) - 1

    return run_batches


def test_file_batches_clean_up_shared_folder(catalog, tmp_path, run):
    contents = {
        monthly_file_path("a", "2021-01"): [f"{TIMES_HEADER},note", f"{TIMES},1"],
        monthly_file_path("a", "2021-02"): [TIMES_HEADER, "never,ever"],
    }
    source = Deliveries(write_files(tmp_path / "trips", contents))
    shared_dir = get_shared_folder(catalog.spark)
    entries_before = set(Folder(catalog.spark, shared_dir).entries(""))
    load_arriving_files(
        catalog, source, "trips", run, files_per_batch=1
    ).awaitTermination()
    assert set(Folder(catalog.spark, shared_dir).entries("")) <= entries_before
    assert_rows_equal(catalog.read("trips").select("note"), [(1,)])
    assert_rows_equal(
        catalog.read("trips_refused").select("file_path"),
        [(monthly_file_path("a", "2021-02"),)],
    )


def test_files_are_loaded_once_across_restarts(database, tmp_path, run):
    first, second, third, invalid = (
        monthly_file_path(fleet, "2021-01")
        for fleet in ("a:b", "_" * 220, "c [1]", "d")
    )
    base_dir = write_files(
        tmp_path / "trips",
        {first: [TIMES_HEADER, TIMES, TIMES], second: [TIMES_HEADER, TIMES]},
    )
    database.create("trips", database.spark.range(3))
    load_arriving_files(
        database, Deliveries(base_dir), "trips", run, files_per_batch=1
    ).awaitTermination()

    late_files = {
        third: [f"extra,{TIMES_HEADER}", f"1,{TIMES}"],
        invalid: ["other"],
        monthly_file_path("a/b", "2021-01"): ["stray"],
    }
    write_files(Path(base_dir), late_files)
    load_arriving_files(database, Deliveries(base_dir), "trips", run).awaitTermination()
    delete_last_commit(run)
    load_arriving_files(database, Deliveries(base_dir), "trips", run).awaitTermination()
    assert_rows_equal(
        database.read("trips").select(*POSITION_COLUMNS),
        [(first, 0), (first, 1), (second, 0), (third, 0)],
    )
    assert_rows_equal(
        database.read(rejects_table_name("trips")), [(invalid, 0, 0, "bad_header")]
    )


def test_deduplicates_late_arriving_trips(catalog, feed, run):
    feed(
        lambda trips: store_distinct_trips(trips, catalog, "trips", run),
        [
            *[make_trip_event(0, make_timestamp(0), total=0.0)] * 3,
            make_trip_event(1, None),
            make_trip_event(2, FAR_FUTURE_TIME),
        ],
        [
            make_trip_event(3, make_timestamp(0), total=-0.0),
            make_trip_event(4, None),
            make_trip_event(5, make_timestamp(0), total=1.0),
        ],
    )
    expected = [
        (make_timestamp(0), 0.0),
        (make_timestamp(0), 1.0),
        (None, None),
        (FAR_FUTURE_TIME, None),
    ]
    assert_rows_equal(catalog.read("trips").select(PICKUP, "total_amount"), expected)


def test_deduplicates_replayed_rows_at_any_row_index(spark, feed, run, tmp_path):
    output_dir = str(tmp_path / "once")
    indexes = [0, 7, 8, 2**14 - 1, 2**14, 2**40, 2**63 - 1]

    def start_query(trips):
        deduplicated_df = deduplicate_stream(
            trips.selectExpr(*POSITION_COLUMNS, "row_index AS place", "total_amount")
        )
        return run.start(spark, deduplicated_df.writeStream.option("path", output_dir))

    feed(
        start_query,
        [make_trip_event(index, None) for index in indexes[::2] * 3],
        [make_trip_event(index, None) for index in indexes * 2],
    )
    assert_rows_equal(
        spark.read.parquet(output_dir), [(index, None) for index in indexes]
    )


def test_late_trip_updates_its_hourly_window(database, feed, run):
    feed(
        lambda trips: summaries.keep_hourly_zone_counts(trips, database, "hours", run),
        [
            make_trip_event(0, make_timestamp(5), None, 2.0),
            make_trip_event(1, FAR_FUTURE_TIME),
            make_trip_event(2, None),
        ],
        [
            make_trip_event(0, make_timestamp(5), None, 2.0),
            make_trip_event(3, make_timestamp(59.9), None, -1.0),
            make_trip_event(4, make_timestamp(60)),
        ],
    )
    expected = [
        (make_timestamp(0), None, 3, 3.0),
        (make_timestamp(60), 1, 1, None),
        (FAR_FUTURE_TIME, 1, 1, None),
    ]
    assert_rows_equal(database.read("hours").drop(summaries.PARTITION_COLUMN), expected)


def check_borough_totals(spark, database, feed, run):
    zones = spark.createDataFrame(
        [(1, "North", None, None), (2, None, None, None)], SCHEMAS["zone_lookup"]
    )
    feed(
        lambda trips: summaries.keep_borough_daily_totals(
            trips, zones, database, "days", run
        ),
        [
            make_trip_event(0, make_timestamp(9), 1, 2.0),
            make_trip_event(1, make_timestamp(1), 2),
            make_trip_event(2, None),
        ],
        [
            make_trip_event(0, make_timestamp(9), 1, 2.0),
            make_trip_event(3, make_timestamp(3), 1, 5.0),
            make_trip_event(4, make_timestamp(4), 99),
            make_trip_event(5, make_timestamp(2), None),
        ],
    )
    expected = [
        (date(2021, 3, 14), "North", 2, 7.0, make_timestamp(9)),
        (date(2021, 3, 14), None, 3, None, make_timestamp(4)),
    ]
    assert_rows_equal(database.read("days").drop(summaries.PARTITION_COLUMN), expected)


def test_borough_totals_count_replayed_row_once(spark, database, feed, run):
    check_borough_totals(spark, database, feed, run)


def test_borough_totals_with_lookup_too_large_to_broadcast(
    spark, catalog, feed, run, no_broadcasts
):
    check_borough_totals(spark, catalog, feed, run)


def test_batch_opens_each_state_store_once_with_one_lookup_per_position(
    spark, catalog, feed, run
):
    zones = spark.createDataFrame([(1, "North", None, None)], SCHEMAS["zone_lookup"])
    queries = []

    def start_query(trips):
        queries.append(
            summaries.keep_borough_daily_totals(trips, zones, catalog, "days", run)
        )
        return queries[-1]

    feed(
        start_query,
        [make_trip_event(index, make_timestamp(index)) for index in range(50)],
    )
    agg_operator, dedup_operator = queries[0].recentProgress[0]["stateOperators"]
    assert (
        agg_operator["numStateStoreInstances"]
        == dedup_operator["numStateStoreInstances"]
        == run.state_partitions
    )
    assert dedup_operator["customMetrics"]["rocksdbGetCount"] == 50
    assert not list(Path(run.checkpoint).rglob("*.changelog"))


def test_state_store_enables_compression_and_disables_preallocation(catalog, feed, run):
    feed(
        lambda trips: summaries.keep_hourly_zone_counts(trips, catalog, "hours", run),
        [make_trip_event(0, make_timestamp(0))],
    )
    with ZipFile(next(Path(run.checkpoint).rglob("1.zip"))) as snapshot:
        (options,) = (
            snapshot.read(name).decode()
            for name in snapshot.namelist()
            if name.startswith("OPTIONS")
        )
    assert {"compression=kZSTD", "allow_fallocate=false"} <= set(options.split())


def test_state_with_null_keys_persists_across_trigger_changes(
    spark, catalog, run, tmp_path
):
    zones = spark.createDataFrame([(1, "North", None, None)], SCHEMAS["zone_lookup"])
    input_dir = str(tmp_path / "inbox")
    replayed_rows = [
        make_trip_event(0, make_timestamp(0), 1, 2.0),
        make_trip_event(None, make_timestamp(1), None),
        make_trip(None, 0, **{PICKUP: make_timestamp(2)}),
        make_trip_event(1, None),
    ]
    for index, interval in enumerate(["1 second", None, "1 second"]):
        rows = [
            *replayed_rows,
            *replayed_rows,
            make_trip_event(10 + index, make_timestamp(index), 1, 1.0),
        ]
        spark.createDataFrame(rows, SCHEMAS["trip_history"]).coalesce(2).write.parquet(
            input_dir, mode="append"
        )
        trips = read_parquet_stream(spark, input_dir, SCHEMAS["trip_history"])
        query = summaries.keep_borough_daily_totals(
            trips, zones, catalog, "days", replace(run, interval=interval)
        )
        query.processAllAvailable()
        query.stop()
    assert {path.stem for path in Path(run.checkpoint).rglob("*.changelog")} == {
        "1",
        "3",
    }
    expected = [
        (date(2021, 3, 14), "North", 4, 5.0, make_timestamp(2)),
        (date(2021, 3, 14), None, 2, None, make_timestamp(2)),
    ]
    assert_rows_equal(catalog.read("days").drop(summaries.PARTITION_COLUMN), expected)


def test_late_trip_merges_two_sessions(catalog, feed, run):
    feed(
        lambda trips: summaries.keep_busy_spells(trips, catalog, "spells", run),
        [
            make_trip_event(0, make_timestamp(0)),
            make_trip_event(1, make_timestamp(60)),
            make_trip_event(2, make_timestamp(90.001)),
            make_trip_event(3, make_timestamp(30), 2),
            make_trip_event(4, make_timestamp(30), None),
        ],
        [
            make_trip_event(5, make_timestamp(30)),
            make_trip_event(5, make_timestamp(30)),
        ],
    )
    expected = [
        (1, make_timestamp(0), make_timestamp(60), 4),
        (1, make_timestamp(90.001), make_timestamp(90.001), 1),
        (2, make_timestamp(30), make_timestamp(30), 1),
    ]
    assert_rows_equal(
        catalog.read("spells").select(*summaries.SESSION_COLUMNS), expected
    )


def test_download_status_handles_late_success_between_failures(database, feed, run):
    feed(
        lambda attempts: keep_download_status(attempts, database, "status", run),
        [
            (1, "a", make_timestamp(1), 500, None),
            (2, "a", make_timestamp(5), None, None),
            (3, "b", make_timestamp(1), 200, None),
        ],
        [
            (4, "a", make_timestamp(3), 200, b""),
            (5, "a", make_timestamp(3), 404, b"gone"),
            (6, "a", make_timestamp(0), 200, b"old"),
        ],
        table="trip_downloads",
    )
    expected = [("a", 5, 2, None, make_timestamp(3), 2), ("b", 1, 3, 200, None, 1)]
    assert_rows_equal(database.read("status").select(*STATUS_COLUMNS), expected)


def test_schema_evolution_adds_columns_and_widens_types_across_batches(
    database, tmp_path, run
):
    batches = [
        ("code,empty", "007,"),
        ("Code,code,fee.x y", "true,8,1"),
        ("code,fee.x y", "A1,2.5"),
    ]
    for month, (header, fields) in enumerate(batches, 1):
        lines = [f"{TIMES_HEADER},{header}", f"{TIMES},{fields}", TIMES]
        base_dir = write_files(
            tmp_path / "trips", {monthly_file_path("a", f"2021-0{month}"): lines}
        )
        load_arriving_files(
            database, Deliveries(base_dir), "trips", run
        ).awaitTermination()
    assert dict(database.read("trips").dtypes)["empty"] == "string"
    values_df = EvolvingTable(database, "trips", TRIP_CSV_SCHEMA).values()
    expected = [
        ("code", "string", None, None, None, text) for text in ("007", "8", "A1")
    ] + [(None,) * 6] * 3
    expected += [("fee.x y", "double", None, fee, None, None) for fee in (1.0, 2.5)]
    assert_rows_equal(
        values_df.select(*values_df.columns[-6:]),
        [*expected, ("Code", "boolean", None, None, True, None)],
    )


def test_all_null_columns_are_in_schema_but_not_written_or_scanned(
    catalog, tmp_path, run
):
    batches = [("code,idle", "007,"), ("code,texts", "A1,5"), ("fee,unused", "2.5,")]
    for month, (header, fields) in enumerate(batches, 1):
        lines = [f"{TIMES_HEADER},{header}", f"{TIMES},{fields}"]
        base_dir = write_files(
            tmp_path / "trips", {monthly_file_path("a", f"2021-0{month}"): lines}
        )
        load_arriving_files(
            catalog, Deliveries(base_dir), "trips", run
        ).awaitTermination()
    undeclared_columns = ["code", "texts", "fee", "idle", "unused"]
    expected = [
        ("007", None, None, None, None),
        ("A1", 5, None, None, None),
        (None, None, 2.5, None, None),
    ]
    assert_rows_equal(catalog.read("trips").select(*undeclared_columns), expected)

    files = sorted((tmp_path / "database" / "trips").rglob("*.parquet"))
    written_columns = [
        [name for name in undeclared_columns if name in pq.read_schema(file).names]
        for file in files
    ]
    assert written_columns == [["code"], ["code", "texts"], ["fee"]]
    plan = (
        EvolvingTable(catalog, "trips", TRIP_CSV_SCHEMA)
        .values()
        ._jdf.queryExecution()
        .sparkPlan()
    )
    scanned_columns = list(plan.collectLeaves().head().schema().fieldNames())
    assert [name for name in undeclared_columns if name in scanned_columns] == [
        "code",
        "texts",
        "fee",
    ]


def test_replayed_batch_populating_null_column_preserves_other_columns(
    database, tmp_path, run
):
    for fleets, header, fields in [
        ("abcdefgh", "code,late", "007,"),
        ("ijklmnop", "late", "true"),
    ]:
        lines = [f"{TIMES_HEADER},{header}", f"{TIMES},{fields}"]
        base_dir = write_files(
            tmp_path / "trips",
            {monthly_file_path(fleet, "2021-01"): lines for fleet in fleets},
        )
        load_arriving_files(
            database, Deliveries(base_dir), "trips", run
        ).awaitTermination()
    delete_last_commit(run)
    load_arriving_files(database, Deliveries(base_dir), "trips", run).awaitTermination()
    assert_rows_equal(
        database.read("trips").select("code", "late"), [(7, None), (None, True)] * 8
    )


def test_widens_type_of_column_named_like_sql_variable(catalog, tmp_path, run):
    column_name = "a.b `c` ${d}"
    for period, field in [("2021-01", "007"), ("2021-02", "A1")]:
        lines = [f"{TIMES_HEADER},{column_name}", f"{TIMES},{field}"]
        base_dir = write_files(
            tmp_path / "trips", {monthly_file_path("a", period): lines}
        )
        load_arriving_files(
            catalog, Deliveries(base_dir), "trips", run
        ).awaitTermination()
    values_df = EvolvingTable(catalog, "trips", TRIP_CSV_SCHEMA).values()
    assert_rows_equal(
        values_df.select("column_name", "text_value"),
        [(column_name, "007"), (column_name, "A1")],
    )


def test_only_newer_valid_version_replaces_rows_for_url(catalog, feed, run):
    def make_csv_body(row_count: int) -> bytes:
        return "\n".join([TIMES_HEADER, *[TIMES] * row_count]).encode()

    feed(
        lambda attempts: keep_latest_editions(
            attempts, catalog, "trips", run, buckets=2
        ),
        [
            (download_id, url, make_timestamp(5), 200, make_csv_body(2))
            for download_id, url in enumerate("abcd")
        ],
        [
            (4, "a", make_timestamp(5), 200, make_csv_body(1)),
            (5, "b", make_timestamp(9), 200, make_csv_body(0)),
            (6, "c", make_timestamp(1), 200, make_csv_body(3)),
        ]
        + [
            (7, "d", make_timestamp(9), 200, b"<html>"),
            (8, "d", make_timestamp(9), 500, make_csv_body(1)),
        ],
        table="trip_downloads",
    )
    expected = [("a", 0, 4), ("c", 0, 2), ("c", 1, 2), ("d", 0, 3), ("d", 1, 3)]
    assert_rows_equal(
        catalog.read("trips").select("url", "row_index", "download_id"), expected
    )
    assert_rows_equal(
        catalog.read(rejects_table_name("trips")).select("download_id", "fault"),
        [(7, "unsound")],
    )


def test_single_row_batch_preserves_other_partitions_and_cleans_up_temp_files(
    spark, catalog, tmp_path
):
    midnight = datetime(2021, 5, 1)
    trips = [
        make_trip_event(0, make_timestamp(0)),
        make_trip_event(1, FAR_FUTURE_TIME),
        make_trip_event(2, midnight),
        make_trip_event(3, midnight - timedelta(minutes=30)),
    ]
    attempts = [
        (index, url, make_timestamp(index), 500, None)
        for index, url in enumerate("abca")
    ]
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    entries_before = set(shared_dir.iterdir())
    jobs = [
        (summaries.keep_busy_spells, "trip_history", trips),
        (keep_download_status, "trip_downloads", attempts),
    ]
    for job, table, rows in jobs:
        input_dir = str(tmp_path / table)
        run = StreamRun(str(tmp_path / f"{table}-progress"))
        files_by_batch = []
        for batch in (rows[:-1], rows[-1:]):
            spark.createDataFrame(batch, SCHEMAS[table]).coalesce(1).write.parquet(
                input_dir, mode="append"
            )
            job(
                read_parquet_stream(spark, input_dir, SCHEMAS[table]),
                catalog,
                table,
                run,
            ).awaitTermination()
            files_by_batch.append(set(catalog.read(table).inputFiles()))
        assert (
            len(files_by_batch[0] & files_by_batch[1]) == 2
            and catalog.read(table).count() == 3
        )
    assert set(shared_dir.iterdir()) == entries_before


def test_new_run_truncates_target_table_even_without_input(spark, catalog, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {})
    zones = spark.createDataFrame([], SCHEMAS["zone_lookup"])
    trips, attempts = (
        read_parquet_stream(spark, input_dir, SCHEMAS[name])
        for name in ("trip_history", "trip_downloads")
    )
    jobs = [
        partial(load_arriving_files, catalog, Deliveries(input_dir)),
        partial(summaries.keep_borough_daily_totals, trips, zones, catalog),
        partial(summaries.keep_hourly_zone_counts, trips, catalog),
        *(
            partial(job, trips, catalog)
            for job in (store_distinct_trips, summaries.keep_busy_spells)
        ),
        *(
            partial(job, attempts, catalog)
            for job in (keep_download_status, keep_latest_editions)
        ),
    ]
    for index, job in enumerate(jobs):
        catalog.replace("target", spark.range(0, 3, numPartitions=1))
        job("target", StreamRun(str(tmp_path / f"progress-{index}"))).awaitTermination()
        assert catalog.read("target").isEmpty()


def test_running_stream_discovers_new_files(catalog, tmp_path):
    base_dir = write_files(tmp_path / "trips", {})
    query = load_arriving_files(
        catalog,
        Deliveries(base_dir),
        "trips",
        StreamRun(str(tmp_path / "progress"), "1 second"),
    )
    try:
        write_files(
            tmp_path / "upload",
            {monthly_file_path("a", "2021-01"): [TIMES_HEADER, TIMES]},
        )
        (tmp_path / "upload" / "a").rename(Path(base_dir, "a"))
        while len(query.recentProgress) < 3:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert catalog.read("trips").count() == 1
