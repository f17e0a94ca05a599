"""Run exports on the tables in a data directory, writing output to new subfolders of the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from tripdock.operators.columns import with_constant
from tripdock.plans import export
from tripdock.tables import read_table
from tripdock.workspace import create_scratch_folder


def constant_column(spark: SparkSession, data_dir: str, month: int = 12) -> DataFrame:
    """Return the daily ride counts with the run's month as a constant column."""
    return with_constant(read_table(spark, data_dir, "daily_rides"), "month", month)


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored trips partitioned by pickup month and read them back."""
    trips = read_table(spark, data_dir, "trip_history")
    return export.export_by_pickup_month(
        trips, create_scratch_folder(spark, "trips").location
    )


def daily_rides_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily ride counts partitioned by year and month and read them back."""
    trips = read_table(spark, data_dir, "trip_history")
    return export.export_daily_rides(
        trips, create_scratch_folder(spark, "daily-rides").location
    )
