"""Synchronize the zone lookup table with the zone file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tripdock.schema import ZONE_COLUMNS, ZONE_CSV_SCHEMA
from tripdock.sinks.changes import overwrite_rejects
from tripdock.sinks.database import Database
from tripdock.sources.refusals import log_rejects
from tripdock.sources.zones import get_latest_zones, scan_zone_file
from tripdock.workspace import materialize

# ZONE_TABLE mirrors the zone file; LOOKUP_TABLE has one row per zone ID.
ZONE_TABLE = "taxi_zones"
LOOKUP_TABLE = "zone_lookup"


def refresh_lookup(
    database: Database, zone_file: str, table: str = ZONE_TABLE
) -> DataFrame:
    """Overwrite the schema and data of ``table`` with the zone file's well-formed records.

    Column types are inferred and no index column is added. Returns the ``row_index`` and ``raw_line`` of malformed
    records, which are also written to ``<table>_refused``.
    """
    with scan_zone_file(database.spark, zone_file) as scan:
        malformed = (
            scan.records().filter("fault IS NOT NULL").select("row_index", "raw_line")
        )
        malformed = materialize(malformed) if scan.refused_count else malformed.limit(0)
        log_rejects("broken zone records", malformed)
        zones = scan.table(
            whole_files=False, position=(), preferred=ZONE_CSV_SCHEMA.types
        )
        if not zones.columns:
            raise ValueError(f"{zone_file} has no usable header")
        database.replace(table, zones)
        overwrite_rejects(database, table, malformed if scan.refused_count else None)
        return malformed


def normalize_zone_columns(raw_zones: DataFrame) -> DataFrame:
    """Project a refreshed zone table onto the four lookup columns. Missing or mistyped columns become all null."""
    stored_types = dict(raw_zones.dtypes)
    return raw_zones.select(
        *(
            (
                col(header)
                if stored_types.get(header) == data_type
                else lit(None).cast(data_type)
            ).alias(name)
            for (header, data_type), name in zip(
                ZONE_CSV_SCHEMA.types.items(), ZONE_COLUMNS, strict=True
            )
        )
    )


def merge_lookup(
    database: Database, zone_file: str, table: str = LOOKUP_TABLE
) -> DataFrame:
    """Upsert the zone file into ``table``, creating it if needed. Retired zones are kept so historical trips resolve.

    The last record for each ID is used. Records without a valid ID are logged and written to ``<table>_refused``.
    Returns the result of :func:`compute_zone_changes`.
    """
    with scan_zone_file(database.spark, zone_file, ZONE_CSV_SCHEMA) as scan:
        records = scan.records(ZONE_COLUMNS)
        rejects = records.filter(col("locationid").isNull()).select(
            "row_index", "zone_name", "raw_line"
        )
        reject_count = log_rejects("zone records without a usable id", rejects)
        incoming = get_latest_zones(records)
        merged = materialize(
            compute_zone_changes(
                database.read(table) if database.exists(table) else incoming.limit(0),
                incoming,
            )
        )
        database.replace(table, merged.select(*ZONE_COLUMNS))
        overwrite_rejects(database, table, rejects if reject_count else None)
    return merged


def compute_zone_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged lookup with ``action`` (added, retired, changed or unchanged) and ``old_zone_name``."""
    attributes = struct(*ZONE_COLUMNS[1:])
    joined = existing.select("locationid", attributes.alias("old")).join(
        incoming.select("locationid", attributes.alias("new")), "locationid", "full"
    )
    action = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "retired")
        .when(col("old") != col("new"), "changed")
        .otherwise("unchanged")
    )
    merged = joined.withColumn("zone", coalesce("new", "old"))
    return merged.select(
        "locationid",
        "zone.*",
        action.alias("action"),
        col("old.zone_name").alias("old_zone_name"),
    )
