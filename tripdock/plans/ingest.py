"""End-to-end ingestion of trips and zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, lit

from tripdock.functions.names import quoted_col
from tripdock.plans.load import (
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    TRIP_TABLE,
    load_month,
    normalize_trip_columns,
)
from tripdock.plans.lookup import LOOKUP_TABLE, ZONE_TABLE, merge_lookup, refresh_lookup
from tripdock.reports.zones import zone_revenue
from tripdock.schema import DEFAULT_CHUNK_SIZE
from tripdock.sinks.changes import overwrite_rejects
from tripdock.sinks.database import Database
from tripdock.sources.monthly import Deliveries


def ingest(
    database: Database,
    source: Deliveries,
    zone_file: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    table: str = TRIP_TABLE,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    *,
    strict: bool = False,
    allow_missing: bool = False,
) -> DataFrame:
    """Run :func:`~tripdock.plans.load.load_month`, then refresh the zone table. This is the loader's entry point.

    Returns ``table_name``, ``row_count``, ``column_count`` and ``null_cells`` for both tables after the load. Rejected
    files are listed in ``<table>_refused``, and malformed zone records in ``taxi_zones_refused``.
    """
    report = load_month(
        database,
        source,
        year,
        month,
        table,
        chunk_size,
        strict=strict,
        allow_missing=allow_missing,
    )
    overwrite_rejects(database, table, report.refused if report.refused_count else None)
    refresh_lookup(database.in_chunks_of(chunk_size), zone_file)
    return table_summary(database, table).union(table_summary(database, ZONE_TABLE))


def table_summary(database: Database, table: str) -> DataFrame:
    """Return a single row with the table's name and its row, column and null cell counts."""
    df = database.read(table)
    non_null_counts = array(*(F.count(quoted_col(name)) for name in df.columns))
    non_null_cells = aggregate(
        non_null_counts, lit(0).cast("bigint"), lambda total, count: total + count
    )
    return df.agg(
        lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        lit(len(df.columns)).cast("bigint").alias("column_count"),
        (F.count("*") * len(df.columns) - non_null_cells).alias("null_cells"),
    )


def load_and_report(
    database: Database,
    source: Deliveries,
    zone_file: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    *,
    allow_missing: bool = False,
) -> DataFrame:
    """Load a month of trips and the zone lookup, then report trip counts and revenue per pickup zone."""
    report = load_month(database, source, year, month, allow_missing=allow_missing)
    overwrite_rejects(
        database, TRIP_TABLE, report.refused if report.refused_count else None
    )
    merge_lookup(database, zone_file)
    return zone_revenue(
        normalize_trip_columns(database.read(TRIP_TABLE)), database.read(LOOKUP_TABLE)
    )
