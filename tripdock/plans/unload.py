"""Unload a history table to monthly CSV files that can be loaded into another database."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tripdock.functions.csv import format_line
from tripdock.functions.periods import file_period
from tripdock.schema import POSITION_COLUMNS, TRIP_CSV_SCHEMA, TRIP_TYPES
from tripdock.sinks.database import Database
from tripdock.sinks.line_files import write_line_files
from tripdock.sources.monthly import Deliveries
from tripdock.sources.refusals import log_rejects
from tripdock.storage import Folder, ScratchFolder
from tripdock.workspace import materialize

# Pointer file containing the folder name of the current export.
LATEST = "LATEST"


@dataclass(frozen=True)
class UnloadResult:
    """Result of :func:`unload_monthly_files`.

    Attributes:
        deliveries: The exported files, usable as the source of any load.
        strays: ``file_path`` and ``row_count`` of stored paths that were skipped because they aren't monthly files.
    """

    deliveries: Deliveries
    strays: DataFrame


def unload_monthly_files(database: Database, table: str, location: str) -> UnloadResult:
    """Write one gzipped CSV file with the 18 trip columns for each monthly source file in ``table``.

    Records keep their stored order and replayed rows are deduplicated. Files are written to a new folder under
    ``location``. The ``LATEST`` pointer is updated only after all files are complete, so :func:`get_latest_export`
    never returns a partial export. Cleaning up previous export folders is left to their owner.
    """
    spark = database.spark
    trips = database.read(table)
    is_monthly = file_period(col("file_path")).isNotNull()
    path_counts = materialize(
        trips.groupBy("file_path").agg(count("*").alias("row_count"))
    )
    skipped_paths = path_counts.filter(~is_monthly)
    log_rejects("stored paths that aren't monthly files", skipped_paths)

    records = (
        trips.filter(is_monthly)
        .selectExpr(*POSITION_COLUMNS, format_line(TRIP_TYPES))
        .distinct()
    )
    headers = path_counts.filter(is_monthly).select(
        "file_path", lit(-1), lit(",".join(TRIP_CSV_SCHEMA.types))
    )
    export_root = Folder(spark, location)
    export_folder = ScratchFolder(spark, location, "export")
    try:
        write_line_files(
            records.union(headers).toDF("file_path", "line_id", "line"), export_folder
        )
        export_folder.make_folder("")
        export_root.write(
            f"{export_folder.name}.{LATEST}", [export_folder.name.encode()]
        )
    except Exception:
        export_folder.discard()
        raise
    export_root.rename(f"{export_folder.name}.{LATEST}", LATEST)
    return UnloadResult(get_latest_export(spark, location), skipped_paths)


def get_latest_export(spark: SparkSession, location: str) -> Deliveries:
    """Return a file source for the latest complete export under ``location``."""
    export_root = Folder(spark, location)
    with export_root.open(LATEST) as pointer:
        return Deliveries(export_root.locate(pointer.read().decode()), multiline=True)
