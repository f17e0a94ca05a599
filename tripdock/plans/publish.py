"""Combine the trip history and newly delivered files into one analysis-ready table."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripdock.audits.copies import (
    duplicate_trips,
    match_refunds,
    with_match_candidate_flag,
)
from tripdock.operators.joins import Lookup
from tripdock.operators.replays import (
    deduplicate_by_position,
    with_position_flag,
    normalize_negative_zeros,
    exclude_positions,
)
from tripdock.plans.load import LoadReport
from tripdock.reports.zones import ZoneNameLookup
from tripdock.schema import DROPOFF, PICKUP, POSITION_COLUMNS, TRIP_COLUMNS
from tripdock.sinks.database import Database
from tripdock.sources.monthly import Deliveries
from tripdock.workspace import materialize, staging

CLEAN_TABLE = "clean_trips"
REJECTED_TABLE = "rejected_trips"

_HAS_POSITIVE_DURATION = f"({DROPOFF} > {PICKUP}) IS TRUE"

# The first matching condition determines a trip's status.
_STATUS_SQL = f"""
    CASE WHEN is_duplicate THEN 'duplicate'
         WHEN total_amount < 0 THEN 'refund'
         WHEN is_cancelled THEN 'cancelled'
         WHEN {_HAS_POSITIVE_DURATION} THEN 'clean'
         ELSE 'bad_time'
    END"""

# Nearly all trips can be classified as clean without comparing them to other rows. Never evaluates to null.
_IS_KNOWN_CLEAN = f"NOT may_have_partner AND (total_amount < 0) IS NOT TRUE AND {_HAS_POSITIVE_DURATION}"


@dataclass(frozen=True)
class PublishResult:
    """Result of :func:`publish_clean_trips`.

    Attributes:
        report: Validation results for all delivered files.
        trips_by_status: Trip count for each status that occurs.
    """

    report: LoadReport
    trips_by_status: dict[str, int]


def publish_clean_trips(
    database: Database,
    history: DataFrame,
    source: Deliveries,
    zones: DataFrame,
    clean_table: str = CLEAN_TABLE,
    rejected_table: str = REJECTED_TABLE,
) -> PublishResult:
    """Overwrite ``clean_table`` with the clean trips and ``rejected_table`` with the rest.

    The input is the records of all valid monthly files plus the deduplicated history rows of every other path. Clean
    trips are enriched with zone names. Rejected trips get a ``status``: ``duplicate`` (of an earlier trip), ``refund``,
    ``cancelled`` (a charge reversed by a refund) or ``bad_time`` (a time is null or dropoff is not after pickup).

    ``history`` should be a stored table because the trips are scanned three times: to find duplicate and refund match
    candidates, to extract the few trips not known to be clean, and to write the rest. Only the extracted trips are
    shuffled and compared.
    """
    with source.scan(database.spark) as scan, staging(database.spark) as stage:
        superseded_paths = Lookup(scan.sound.select("file_path"), ["file_path"])
        stored = superseded_paths.join(
            history.select(*POSITION_COLUMNS, *TRIP_COLUMNS), "left_anti", salted=False
        )
        # With too many paths to broadcast, the anti join shuffles the history. Stage it so that happens only once.
        stored = normalize_negative_zeros(
            stored if superseded_paths.is_small else stage(stored)
        )
        incoming = scan.trips().withColumn("is_stored", lit(False))
        trips = incoming.unionByName(stored.withColumn("is_stored", lit(True)))
        trips, row_count = with_match_candidate_flag(trips, "may_have_partner")

        reject_candidates = stage(trips.filter(f"NOT ({_IS_KNOWN_CLEAN})"))
        classified = stage(_deduplicate_stored_rows(_with_status(reject_candidates)))
        status_counts = Counter(
            dict(classified.groupBy("status").count().collect())
        ) + Counter(clean=row_count - reject_candidates.count())

        known_clean = trips.filter(_IS_KNOWN_CLEAN).select(
            *POSITION_COLUMNS, *TRIP_COLUMNS
        )
        clean = ZoneNameLookup(zones).of_route(
            known_clean.unionByName(
                classified.filter("status = 'clean'").drop("status")
            )
        )
        # The history may come from either target table, so this write, the last step to read it, must run first.
        database.replace(
            clean_table,
            clean.select(
                *POSITION_COLUMNS, *TRIP_COLUMNS, "pickup_zone", "dropoff_zone"
            ),
        )
        database.replace(rejected_table, classified.filter("status != 'clean'"))
        return PublishResult(LoadReport.of(scan), dict(status_counts))


def read_published_trips(
    database: Database,
    clean_table: str = CLEAN_TABLE,
    rejected_table: str = REJECTED_TABLE,
) -> DataFrame:
    """Union the clean and rejected tables. Every trip has a ``status``; only clean trips have zone names."""
    clean = database.read(clean_table).withColumn("status", lit("clean"))
    return database.read(rejected_table).unionByName(clean, allowMissingColumns=True)


def _with_status(trips: DataFrame) -> DataFrame:
    duplicates = materialize(duplicate_trips(trips).select(*POSITION_COLUMNS))
    refunds = match_refunds(exclude_positions(trips, duplicates))
    cancelled = (
        refunds.filter("charge_path IS NOT NULL")
        .select("charge_path", "charge_index")
        .toDF(*POSITION_COLUMNS)
    )
    flagged = with_position_flag(
        with_position_flag(trips, duplicates, "is_duplicate"), cancelled, "is_cancelled"
    )
    return flagged.selectExpr(
        *POSITION_COLUMNS, *TRIP_COLUMNS, f"{_STATUS_SQL} AS status", "is_stored"
    )


def _deduplicate_stored_rows(classified: DataFrame) -> DataFrame:
    """Deduplicate stored rows by position. Incoming file records cannot be replays, so they pass through unchanged."""
    stored = deduplicate_by_position(
        classified.filter("is_stored"), *TRIP_COLUMNS, "status"
    )
    return classified.filter("NOT is_stored").drop("is_stored").unionByName(stored)
