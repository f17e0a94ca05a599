"""Summary tables maintained incrementally from a stream of trips.

No watermarks are used, so late trips are still counted and a far-future timestamp cannot close a window. Aggregation
state grows with the number of zones and the time range, not with the number of trips. Each micro-batch is idempotent
and rewrites only the affected month partitions.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from tripdock.functions.names import is_one_of
from tripdock.functions.nulls import all_not_null
from tripdock.functions.times import (
    epoch_micros,
    truncate_to_hour,
    month_label,
    pickup_date,
)
from tripdock.operators.partitions import clustered
from tripdock.reports.zones import ZoneNameLookup
from tripdock.schema import PICKUP, POSITION_COLUMNS
from tripdock.sinks.changes import upsert
from tripdock.sinks.database import Database
from tripdock.streaming.distinct import deduplicate_stream
from tripdock.streaming.runner import BATCH_ID_COLUMN, StreamRun, with_batch_id
from tripdock.workspace import staging

# Summary tables are partitioned by this derived column so that a batch rewrites only the affected months.
PARTITION_COLUMN = "pickup_month"

SESSION_COLUMNS = ("pulocationid", "first_pickup", "last_pickup", "trips")

# Partition value for sessions that cross a month boundary: at most one per zone and month.
_SPANNING = "spanning"
_SESSION_SCHEMA = (
    "pulocationid bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trips bigint, "
    f"{BATCH_ID_COLUMN} bigint, {PARTITION_COLUMN} string"
)


def keep_hourly_zone_counts(
    trips: DataFrame, database: Database, table: str, run: StreamRun
) -> StreamingQuery:
    """Maintain ``trips`` and ``revenue`` per ``hour_start`` and pickup zone in ``table``."""
    totals = (
        trips.filter(all_not_null(PICKUP))
        .groupBy(truncate_to_hour(col(PICKUP)).alias("hour_start"), "pulocationid")
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    return _upsert_changes(totals, ["hour_start", "pulocationid"], database, table, run)


def keep_borough_daily_totals(
    trips: DataFrame, zones: DataFrame, database: Database, table: str, run: StreamRun
) -> StreamingQuery:
    """Maintain ``trips``, ``revenue`` and ``last_pickup`` per ``pickup_date`` and ``borough`` in ``table``.

    Replayed rows are deduplicated within and across batches, which requires one state entry per source position.
    """
    enriched_trips = ZoneNameLookup(zones).of_pickup(trips.filter(all_not_null(PICKUP)))
    projected_trips = enriched_trips.select(
        *POSITION_COLUMNS, PICKUP, "pickup_borough", "total_amount"
    )
    totals = (
        deduplicate_stream(projected_trips)
        .groupBy(
            pickup_date().alias("pickup_date"), col("pickup_borough").alias("borough")
        )
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    return _upsert_changes(totals, ["pickup_date", "borough"], database, table, run)


def keep_busy_spells(
    trips: DataFrame,
    database: Database,
    table: str,
    run: StreamRun,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize pickups by zone and maintain each session's ``SESSION_COLUMNS`` in ``table``.

    A session ends when the time to the next pickup exceeds ``gap``, which must be at most one day. Pickups in a time
    bucket of that width always share a session, so each batch is pre-aggregated by zone and bucket to bound the row
    count of busy zones. The buckets are then merged with existing sessions from the months within ``gap`` of them.
    The target table is the only state.
    """
    if not timedelta(0) < gap <= timedelta(days=1):
        raise ValueError("The gap must be positive and at most a day")
    if run.is_new(database.spark):
        database.create_empty(table, _SESSION_SCHEMA, PARTITION_COLUMN)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pickup_micros = epoch_micros(col(PICKUP))
        gap_micros = gap // timedelta(microseconds=1)
        buckets = batch.groupBy(
            "pulocationid", pickup_micros - pmod(pickup_micros, lit(gap_micros))
        ).agg(
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            count("*").alias("trips"),
        )
        months_df = batch.select(
            explode(
                array(*(month_label(col(PICKUP) + offset) for offset in (-gap, gap)))
            )
        )
        if months := [month for (month,) in months_df.distinct().collect()]:
            partitions = [_SPANNING, *months]
            existing = database.read(table).filter(
                is_one_of(PARTITION_COLUMN, partitions)
            )
            sessions = _merge_sessions(
                buckets.select(*SESSION_COLUMNS).unionByName(existing, True),
                batch_id,
                gap,
            )
            database.replace_partitions(
                table,
                clustered(sessions, PARTITION_COLUMN),
                PARTITION_COLUMN,
                emptied=partitions,
            )

    return run.for_each_batch(
        trips.filter(all_not_null(PICKUP, "pulocationid")).select(
            "pulocationid", PICKUP
        ),
        write_batch,
    )


def _merge_sessions(intervals: DataFrame, batch_id: int, gap: timedelta) -> DataFrame:
    """Merge existing sessions with new buckets (null batch ID). Each zone has at most two input rows per ``gap``."""
    zone_window = Window.partitionBy("pulocationid")
    ordered_window = zone_window.orderBy("first_pickup", BATCH_ID_COLUMN)
    # A batch's sessions are committed atomically, so a zone with this batch ID already includes the batch's buckets.
    intervals = intervals.withColumn(
        "is_replay", F.max(BATCH_ID_COLUMN).over(zone_window).eqNullSafe(batch_id)
    )
    intervals = intervals.filter(f"{BATCH_ID_COLUMN} IS NOT NULL OR NOT is_replay")
    session_cutoff = (
        F.max("last_pickup").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + gap
    )
    sessions = (
        intervals.withColumn("starts", col("first_pickup") > session_cutoff)
        .withColumn("spell", count_if("starts").over(ordered_window))
        .groupBy("pulocationid", "spell")
        .agg(F.min("first_pickup"), F.max("last_pickup"), F.sum("trips"))
        .drop("spell")
        .toDF(*SESSION_COLUMNS)
    )
    first = month_label(col("first_pickup"))
    last = month_label(col("last_pickup"))
    return with_batch_id(sessions, batch_id).withColumn(
        PARTITION_COLUMN, when(first == last, first).otherwise(_SPANNING)
    )


def _upsert_changes(
    totals: DataFrame,
    keys: Sequence[str],
    database: Database,
    table: str,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert each batch's updated totals as full values, not deltas. The first key must be a timestamp or date."""
    totals = totals.withColumn(PARTITION_COLUMN, month_label(col(keys[0])))
    if run.is_new(database.spark):
        database.create_empty(table, totals.schema, PARTITION_COLUMN)

    def upsert_batch(updates: DataFrame, _: int) -> None:
        # Stage first: an upsert scans its input twice in one plan, and the second scan would miss the cache and
        # update the streaming state again.
        with staging(updates.sparkSession) as stage:
            upsert(
                database,
                table,
                stage(clustered(updates, PARTITION_COLUMN)),
                keys,
                PARTITION_COLUMN,
            )

    return run.for_each_batch(totals, upsert_batch, "update")
