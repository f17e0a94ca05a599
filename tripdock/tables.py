"""Schemas and a reader for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tripdock.schema import TRIP_TYPES

TRIP_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in TRIP_TYPES.items())

SCHEMAS = {
    "trip_lines": "line_id bigint, file_path string, line string",
    "trip_history": f"file_path string, row_index bigint, {TRIP_SCHEMA}",
    "trip_downloads": "download_id bigint, url string, fetched_at timestamp_ntz, http_status int, body binary",
    "trip_files": "file_path string, content binary",
    "zone_lines": "line_id bigint, line string",
    "zone_lookup": "locationid bigint, borough string, zone_name string, service_zone string",
    "daily_rides": "cab_id bigint, day bigint, num_rides bigint",
    "dir_entries": "entry_path string, is_file boolean, content binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``, using an explicit schema to skip inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
