"""Load with record-level validation, quarantining invalid records instead of rejecting the whole file.

A *quarantine table* stores each record's ``file_path``, ``row_index``, ``reason`` (``bad_header``, ``broken`` or
``invalid_value``), ``raw_line`` and file ``header``. This is enough to reparse the record even after the source file
has been replaced.
"""

from pyspark.sql import DataFrame

from tripdock.operators.joins import Lookup
from tripdock.operators.replays import exclude_positions
from tripdock.schema import POSITION_COLUMNS, TRIP_COLUMNS, CsvSchema
from tripdock.sinks.database import Database
from tripdock.sources import records as parsing
from tripdock.sources.monthly import Deliveries
from tripdock.workspace import stage_as_parquet

QUARANTINE_TABLE = "trip_quarantine"


def load_with_quarantine(
    database: Database,
    source: Deliveries,
    table: str,
    quarantine_table: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Load all monthly files, overwriting ``table`` with valid records and ``quarantine_table`` with the rest.

    Every record keeps its source position. Returns the union of both tables without the ``header`` column.
    """
    with source.scan(database.spark) as scan:
        invalid = (
            scan.records()
            .filter("fault IS NOT NULL")
            .selectExpr(*POSITION_COLUMNS, "fault AS reason", "raw_line")
        )
        database.replace(
            quarantine_table, Lookup.computed(scan.headers, ["file_path"]).join(invalid)
        )
        database.replace(table, scan.trips(whole_files=False))
    return (
        database.read(quarantine_table)
        .drop("header")
        .unionByName(database.read(table), allowMissingColumns=True)
    )


def release_quarantine(
    database: Database,
    schema: CsvSchema,
    table: str,
    quarantine_table: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Move quarantined records that are valid under a more lenient ``schema`` into ``table`` and return them.

    Use this once the root cause is known, such as a fleet that renamed its columns or writes dates with slashes.
    Records are appended idempotently before being removed from quarantine, so an interrupted run is safe to retry.
    """
    quarantined = database.read(quarantine_table)
    lines = quarantined.filter(f"reason != '{parsing.MALFORMED}'").withColumnRenamed(
        "raw_line", "line"
    )
    headers = parsing.with_header_names(
        lines.select("header").distinct(), schema
    ).filter("header_fault IS NULL")
    layouts = Lookup.computed(
        headers.selectExpr("header", *parsing.header_layout_sql("names", schema)),
        ["header"],
    )
    parsed = parsing.with_parsed_values(layouts.join(lines), schema, TRIP_COLUMNS)
    released = (
        stage_as_parquet(parsed.select(*POSITION_COLUMNS, *TRIP_COLUMNS, "fault"))
        .filter("fault IS NULL")
        .drop("fault")
    )
    database.append(table, exclude_positions(released, database.read(table)))
    database.replace(quarantine_table, exclude_positions(quarantined, released))
    return released
