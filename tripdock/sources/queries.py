"""Queries that run the source readers against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripdock.operators import overview
from tripdock.operators.columns import cast_columns, nullify_missing_tokens
from tripdock.schema import (
    DEFAULT_CHUNK_SIZE,
    DROPOFF,
    PICKUP,
    POSITION_COLUMNS,
    TRIP_COLUMNS,
    TRIP_CSV_SCHEMA,
    TRIP_TYPES,
    CsvSchema,
)
from tripdock.sources import downloads
from tripdock.sources.lines import LineTable, index_records, record_counts
from tripdock.tables import read_table
from tripdock.workspace import create_scratch_folder


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's consecutive, zero-based index within its file."""
    return index_records(read_table(spark, data_dir, "trip_lines")).select(
        "line_id", *POSITION_COLUMNS
    )


def chunked_scan(
    spark: SparkSession, data_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return every record of every file with its row index and chunk ID."""
    records = index_records(read_table(spark, data_dir, "trip_lines"))
    return records.withColumn(
        "chunk_id", overview.chunk_id(col("row_index"), chunk_size)
    )


def chunk_row_counts(
    spark: SparkSession, data_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Count the records in each chunk of each file."""
    return overview.chunk_counts_from_files(
        record_counts(read_table(spark, data_dir, "trip_lines")), chunk_size
    )


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 18 trip fields of every record as strings, with missing-value tokens replaced by null."""
    return nullify_missing_tokens(_trip_fields(spark, data_dir))


def cast_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric and string fields to their declared types by header name; missing or invalid values become null."""
    types = {
        name: data_type
        for name, data_type in TRIP_TYPES.items()
        if name not in (PICKUP, DROPOFF)
    }
    return cast_columns(
        _trip_fields(spark, data_dir).select("line_id", *types),
        CsvSchema(types),
        strict=False,
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pickup and dropoff times as ``timestamp_ntz``; missing or invalid values become null."""
    types = dict.fromkeys((PICKUP, DROPOFF), "timestamp_ntz")
    return cast_columns(
        _trip_fields(spark, data_dir).select("line_id", *types),
        CsvSchema(types),
        strict=False,
    )


def csv_scan_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips from all complete, valid response bodies. Rejected bodies are logged."""
    trips, _ = downloads.read_downloaded_trips(
        read_table(spark, data_dir, "trip_downloads")
    )
    return trips


def fetch_remote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each URL's latest successful download in a new folder on shared storage and return the manifest."""
    attempts = read_table(spark, data_dir, "trip_downloads")
    return downloads.land_downloads(
        attempts, create_scratch_folder(spark, "landing").location
    ).drop("landed_path")


def _trip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ``line_id`` and its 18 trip fields as raw strings."""
    raw_schema = CsvSchema(
        dict.fromkeys(TRIP_CSV_SCHEMA.types, "string"), missing_tokens=()
    )
    records = LineTable(read_table(spark, data_dir, "trip_lines"), raw_schema).parsed(
        TRIP_COLUMNS
    )
    return records.select("line_id", *TRIP_COLUMNS)
