"""Tests for the physical plan properties that determine whether a job scales."""

import contextlib
import io
import re

import pytest

from tests.odd_tables import TIMES, TIMES_HEADER, monthly_file_path, make_trip
from tests.support import write_files
from tripdock.audits import queries as audits
from tripdock.audits.copies import duplicate_trips
from tripdock.operators.replays import exclude_positions
from tripdock.plans import history, publish
from tripdock.reports import queries as reports
from tripdock.session import create_local_dataframe
from tripdock.sources import queries as sources
from tripdock.sources.monthly import Deliveries
from tripdock.tables import SCHEMAS, read_table


def get_query_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        sources.cast_declared,
        audits.cast_failure_report,
        audits.type_profile,
        audits.null_token_census,
        audits.table_shape,
    ],
)
def test_lines_are_split_once_in_jvm(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    assert plan.count("split(line") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_file_scan_does_not_shuffle(spark, tmp_path):
    source = Deliveries(
        write_files(
            tmp_path, {monthly_file_path("a", "2021-01"): [TIMES_HEADER, TIMES]}
        )
    )
    assert count_shuffles(source.scan(spark).table()) == 0


def test_zone_lookup_join_does_not_shuffle_trips(spark, sample_dir):
    assert count_shuffles(reports.trips_with_zones(spark, sample_dir)) == 0


def test_line_numbering_avoids_single_partition(spark, sample_dir):
    assert "SinglePartition" not in get_query_plan(
        sources.chunked_scan(spark, sample_dir)
    )


def test_preview_applies_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(audits.head_rows(spark, sample_dir), "simple"),
    )


def test_reports_prune_columns_and_push_down_filters(spark, sample_dir):
    plan = get_query_plan(reports.top_destinations(spark, sample_dir))
    assert "ReadSchema: struct<pulocationid:bigint,dolocationid:bigint>" in plan
    assert "IsNotNull(pulocationid)" in plan


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the plan of every DataFrame that is checkpointed or written during a test."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(method):
        def wrapper(df):
            plans.append(get_query_plan(df, "simple"))
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


@pytest.mark.parametrize(
    "query", [audits.duplicate_trips, audits.refund_matching, audits.resent_trip_groups]
)
def test_duplicate_audits_scan_twice_and_filter_before_shuffle(
    spark, odd_dir, no_broadcasts, stored_plans, query
):
    final_plan = get_query_plan(query(spark, odd_dir), "simple")
    hash_plan, filter_plan = (
        plan
        for plan in [*stored_plans, final_plan]
        for _ in range(plan.count("FileScan"))
    )
    assert "Join" not in hash_plan
    assert "BroadcastHashJoin" in filter_plan and "SortMergeJoin" not in filter_plan


def test_publish_compares_only_duplicate_and_refund_candidates(
    spark, catalog, tmp_path, monkeypatch
):
    lines = [
        f"{TIMES_HEADER},total_amount",
        *(f"{TIMES},{total}" for total in [*range(100), 7, -8]),
    ]
    source = Deliveries(
        write_files(tmp_path / "trips", {monthly_file_path("a", "2021-01"): lines})
    )
    history_df, zones = (
        create_local_dataframe(spark, [], SCHEMAS[name])
        for name in ("trip_history", "zone_lookup")
    )
    compared_amounts = []

    def spy_duplicate_trips(trips):
        compared_amounts.extend(row["total_amount"] for row in trips.collect())
        return duplicate_trips(trips)

    monkeypatch.setattr(publish, "duplicate_trips", spy_duplicate_trips)
    result = publish.publish_clean_trips(catalog, history_df, source, zones)
    assert result.trips_by_status == {
        "clean": 99,
        "duplicate": 1,
        "refund": 1,
        "cancelled": 1,
    }
    assert sorted(compared_amounts) == [-8, 7, 7, 8]


def test_merge_deduplicates_only_stored_rows_near_replayed_row(
    spark, catalog, tmp_path, monkeypatch
):
    path = monthly_file_path("a", "2021-01")
    grouped_indexes = []
    history_df = create_local_dataframe(
        spark,
        [make_trip(path, index) for index in [*range(130), 129]],
        SCHEMAS["trip_history"],
    )
    catalog.create(history.HISTORY_TABLE, history_df, history.FILE_BUCKETS)
    original_distinct = type(history_df).distinct

    def spy_distinct(df):
        if "row_index" in df.columns:
            grouped_indexes.extend(row["row_index"] for row in df.collect())
        return original_distinct(df)

    monkeypatch.setattr(type(history_df), "distinct", spy_distinct)
    changes = history.merge_republished_files(
        catalog, Deliveries(write_files(tmp_path / "trips", {path: [TIMES_HEADER]}))
    )
    assert changes.count() == 130
    assert sorted(grouped_indexes) == [128, 129, 129]


def test_exclude_positions_skips_hot_key_detection(
    spark, odd_dir, no_broadcasts, stored_plans
):
    trips = read_table(spark, odd_dir, "trip_history")
    exclude_positions(trips, trips)
    assert len(stored_plans) == 1


def test_files_are_decompressed_once_without_header_join(
    spark, tmp_path, no_broadcasts, stored_plans
):
    base_dir = write_files(
        tmp_path,
        {monthly_file_path(fleet, "2021-01"): [TIMES_HEADER, TIMES] for fleet in "ab"},
    )
    (tmp_path / monthly_file_path("b", "2021-01")).write_bytes(b"made-up damage")
    assert Deliveries(base_dir).scan(spark).refused_count == 1
    (read_plan,) = (plan for plan in stored_plans if "read_all" in plan)
    assert "Join" not in read_plan


def test_chunk_row_counts_avoids_window_function(spark, odd_dir):
    assert "Window" not in get_query_plan(sources.chunk_row_counts(spark, odd_dir))
