"""Maintain tables of each URL's status and latest trips from a stream of out-of-order download attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, greatest, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tripdock.operators.joins import Lookup, join_aggregate
from tripdock.operators.partitions import clustered
from tripdock.schema import TRIP_COLUMNS
from tripdock.sinks.changes import rejects_table_name
from tripdock.sinks.database import Buckets, Database
from tripdock.sources.downloads import (
    HTTP_OK,
    attempt_order,
    parse_bodies,
    is_successful,
)
from tripdock.sources.refusals import log_rejects
from tripdock.streaming.runner import BATCH_ID_COLUMN, StreamRun, with_batch_id
from tripdock.tables import TRIP_SCHEMA
from tripdock.workspace import staging

STATUS_COLUMNS = (
    "url",
    "attempts",
    "last_download_id",
    "last_status",
    "last_success_at",
    "failures_since",
)

_VERSION_SCHEMA = "url string, fetched_at timestamp_ntz, download_id bigint"
_ATTEMPT_STATE_SCHEMA = f"{_VERSION_SCHEMA}, http_status int, succeeded boolean, attempts bigint, {BATCH_ID_COLUMN} bigint"


def keep_download_status(
    attempts: DataFrame,
    database: Database,
    table: str,
    run: StreamRun,
    buckets: int = 64,
) -> StreamingQuery:
    """Upsert the ``STATUS_COLUMNS`` of each URL into ``table``.

    ``failures_since`` counts the attempts after the latest success, or all attempts if none succeeded. A late-arriving
    success may fall between any two of them, so they are retained in the state table ``<table>_open``, along with the
    latest success, which aggregates all earlier attempts. A batch reads and rewrites only the ``buckets`` of its URLs.
    """
    state_table = f"{table}_open"
    url_buckets = Buckets.hashed("url", buckets)
    if run.is_new(database.spark):
        database.create_empty(state_table, _ATTEMPT_STATE_SCHEMA, url_buckets)
        database.create_empty(
            table, _summarize_url_status(database.read(state_table)).schema, url_buckets
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(database.spark) as stage:
            urls_df = stage(batch_df.select("url").distinct())
            state_df = stage(database.read_groups(state_table, url_buckets, urls_df))
            # State is updated atomically, so any row with this batch ID means the whole batch was already applied.
            if state_df.filter(col(BATCH_ID_COLUMN) == batch_id).isEmpty():
                state_df = stage(
                    clustered(
                        with_batch_id(
                            _compact_attempts(
                                batch_df.unionByName(state_df.drop(BATCH_ID_COLUMN))
                            ),
                            batch_id,
                        ),
                        "url",
                    )
                )
                database.replace_groups(state_table, state_df, url_buckets, urls_df)
            database.replace_groups(
                table, _summarize_url_status(state_df), url_buckets, urls_df
            )

    counted_df = attempts.withColumns(
        {"succeeded": is_successful(), "attempts": lit(1).cast("bigint")}
    )
    return run.for_each_batch(counted_df.drop("body"), write_batch)


def keep_latest_editions(
    attempts: DataFrame,
    database: Database,
    table: str,
    run: StreamRun,
    buckets: int = 64,
) -> StreamingQuery:
    """Maintain ``table`` with only the records from each URL's latest complete, valid response body.

    A newer version atomically replaces all rows for its URL, even if it has no records; a late-arriving older version
    is ignored. ``<table>_editions`` tracks the current versions, and ``<table>_refused`` lists the HTTP 200 responses
    that can't be loaded. Versions are committed last, so a replayed batch writes the same rows.
    """
    versions_table = f"{table}_editions"
    url_buckets = Buckets.hashed("url", buckets)
    if run.is_new(database.spark):
        database.create_empty(
            table,
            f"url string, row_index bigint, download_id bigint, {TRIP_SCHEMA}",
            url_buckets,
        )
        database.create_empty(versions_table, _VERSION_SCHEMA, url_buckets)
        database.create_empty(
            rejects_table_name(table),
            f"download_id bigint, fault string, {BATCH_ID_COLUMN} bigint",
            BATCH_ID_COLUMN,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(database.spark) as stage:
            parsed_df = stage(parse_bodies(batch_df))
            rejects_df = (
                parsed_df.filter("fault IS NOT NULL")
                .select("download_id", "fault")
                .distinct()
            )
            if log_rejects("downloads", rejects_df):
                database.replace_partitions(
                    rejects_table_name(table),
                    with_batch_id(rejects_df, batch_id),
                    BATCH_ID_COLUMN,
                )

            valid_df = batch_df.drop("body").join(
                rejects_df, "download_id", "left_anti"
            )
            incoming_df = stage(
                valid_df.groupBy("url").agg(F.max(attempt_order()).alias("edition"))
            )
            current_df = database.read_groups(
                versions_table, url_buckets, incoming_df
            ).select("url", attempt_order().alias("held"))
            updates_df = incoming_df.join(current_df, "url", "left").filter(
                "held IS NULL OR edition >= held"
            )
            updates_df = stage(updates_df.select("url", "edition.*"))
            records_df = Lookup(updates_df, ["download_id"]).join(
                parsed_df.filter("row_index IS NOT NULL"), salted=False
            )
            trips_df = records_df.select(
                "url", "row_index", "download_id", *TRIP_COLUMNS
            )
            database.replace_groups(
                table, url_buckets.clustered(trips_df), url_buckets, updates_df
            )
            database.replace_groups(versions_table, updates_df, url_buckets, updates_df)

    return run.for_each_batch(
        attempts.filter(col("http_status") == HTTP_OK), write_batch
    )


def _compact_attempts(attempts: DataFrame) -> DataFrame:
    """Aggregate the ``attempts`` that precede each URL's latest success into the row for that success."""
    latest_success_df = (
        attempts.filter("succeeded")
        .groupBy("url")
        .agg(F.max(attempt_order()).alias("success"))
    )
    return (
        join_aggregate(attempts, latest_success_df, ["url"], "left")
        .groupBy("url", greatest("success", attempt_order()).alias("place"))
        .agg(
            max_by("http_status", attempt_order()).alias("http_status"),
            bool_or("succeeded").alias("succeeded"),
            F.sum("attempts").alias("attempts"),
        )
        .select("url", "place.*", "http_status", "succeeded", "attempts")
    )


def _summarize_url_status(state_df: DataFrame) -> DataFrame:
    latest_attempt = F.max(struct("fetched_at", "download_id", "http_status"))
    return state_df.groupBy("url").agg(
        F.sum("attempts").alias("attempts"),
        latest_attempt["download_id"].alias("last_download_id"),
        latest_attempt["http_status"].alias("last_status"),
        expr("max(if(succeeded, fetched_at, NULL)) AS last_success_at"),
        expr("sum(if(succeeded, 0, attempts)) AS failures_since"),
    )
