"""Jobs that load one month of trip files into a table.

A *month table* has ``file_path``, the record's position as ``index``, the declared columns under their original header
names, and the undeclared columns with inferred types.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripdock.functions.periods import file_period, format_period
from tripdock.operators.replays import exclude_positions
from tripdock.schema import DEFAULT_CHUNK_SIZE, TRIP_CSV_SCHEMA
from tripdock.session import create_local_dataframe
from tripdock.sinks.database import Database
from tripdock.sources.monthly import Deliveries, TripScan

log = logging.getLogger(__name__)

# Default load parameters.
DEFAULT_YEAR = 2021
DEFAULT_MONTH = 1
TRIP_TABLE = "yellow_taxi_data"

STORED_POSITION = ("file_path", "index")


class InvalidFilesError(Exception):
    """Raised when files fail validation during a strict load."""

    def __init__(self, count: int, file_path: str, reason: str):
        super().__init__(
            f"{file_path} is unsound ({reason}); unsound files in all: {count}"
        )
        self.count = count


@dataclass(frozen=True)
class LoadReport:
    """File validation results for a load.

    Attributes:
        files: One row per file read, with ``records``, ``bad_records`` and ``verdict``.
        refused: The files rejected by validation.
        refused_count: The number of rejected files.
    """

    files: DataFrame
    refused: DataFrame
    refused_count: int

    @classmethod
    def of(cls, scan: TripScan) -> "LoadReport":
        """Build a report from a scan. The report remains readable after the scan is closed."""
        return cls(scan.files, scan.refused, scan.refused_count)


def normalize_trip_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select month table columns under the names audits and reports use: ``row_index`` and lowercase trip columns."""
    trip_columns = [col(name).alias(name.lower()) for name in TRIP_CSV_SCHEMA.types]
    return df.select(
        "file_path", col("index").alias("row_index"), *trip_columns, *extra_columns
    )


def load_month(
    database: Database,
    source: Deliveries,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    table: str = TRIP_TABLE,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    *,
    strict: bool = False,
    allow_missing: bool = False,
) -> LoadReport:
    """Overwrite ``table`` with the records from the month's valid files.

    All declared columns are validated before the table is modified, and an invalid file is rejected in full. The
    ``index`` column is indexed if the database supports it.

    Raises:
        InvalidFilesError: If ``strict`` is set and any file is invalid.
        FileNotFoundError: If the month has no files. With ``allow_missing``, the table is emptied instead.
    """
    database = database.in_chunks_of(chunk_size)
    with source.scan(database.spark, [format_period(year, month)]) as scan:
        if scan.missing_periods and not allow_missing:
            raise FileNotFoundError(
                f"{source.base} has no trip files for {scan.missing_periods[0]}"
            )
        if strict and scan.refused_count:
            first_rejected = scan.refused.orderBy("file_path").first()
            raise InvalidFilesError(
                scan.refused_count,
                first_rejected["file_path"],
                first_rejected["verdict"],
            )
        database.replace(table, scan.table(position=STORED_POSITION))
        database.create_index(table, "index")
        return LoadReport.of(scan)


def reload_months_strictly(
    database: Database, source: Deliveries, table: str = TRIP_TABLE
) -> DataFrame:
    """Run a strict load for each available period, oldest first. A failed run leaves the previous load in place.

    Returns one row per ``period`` with its ``outcome``, invalid file count (``unsound_files``) and the table's state
    after the run (``target_rows``, ``target_period`` and ``target_total``).
    """
    runs = []
    for period in source.periods(database.spark):
        year, month = map(int, period.split("-"))
        try:
            load_month(database, source, year, month, table, strict=True)
            outcome = ("loaded", 0)
        except InvalidFilesError as error:
            log.error("The load of %s failed: %s", period, error)
            outcome = ("failed", error.count)
        runs.append((period, *outcome, *_get_table_stats(database, table)))
    return create_local_dataframe(
        database.spark,
        runs,
        "period string, outcome string, unsound_files bigint, "
        "target_rows bigint, target_period string, target_total double",
    )


def resume_month(
    database: Database,
    source: Deliveries,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    table: str = TRIP_TABLE,
    *,
    attempt: int | None = None,
) -> LoadReport:
    """Resume a partial load by appending only rows whose positions are missing from the table. Needs no checkpoint.

    If the table has an ``attempt`` column, pass the attempt number to set on the appended rows.
    """
    with source.scan(database.spark, [format_period(year, month)]) as scan:
        df = scan.table(
            position=STORED_POSITION, reserved=() if attempt is None else ["attempt"]
        )
        if attempt is not None:
            df = df.withColumn("attempt", lit(attempt).cast("bigint"))
        if database.exists(table):
            df = exclude_positions(df, database.read(table), STORED_POSITION)
        database.append(table, df)
        return LoadReport.of(scan)


def _get_table_stats(
    database: Database, table: str
) -> tuple[int, str | None, float | None]:
    if not database.exists(table):
        return 0, None, None
    agg_exprs = [F.count("*"), file_period(F.max("file_path")), F.sum("total_amount")]
    return tuple(database.read(table).agg(*agg_exprs).collect()[0])
