"""Entry points that run the audits against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, zeroifnull

from tripdock.audits import (
    copies,
    deliveries,
    downloads,
    folders,
    loads,
    profiles,
    quality,
)
from tripdock.tables import read_table


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each delivered file."""
    return deliveries.compute_file_stats(read_table(spark, data_dir, "trip_lines"))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each delivered file."""
    return deliveries.get_first_records(read_table(spark, data_dir, "trip_lines"))


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred and declared types of each file's columns."""
    return deliveries.profile_column_types(read_table(spark, data_dir, "trip_lines"))


def null_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each null token per fleet and column."""
    return deliveries.count_null_tokens(read_table(spark, data_dir, "trip_lines"))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field that can't be cast to its declared type."""
    return deliveries.find_cast_failures(read_table(spark, data_dir, "trip_lines"))


def file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file and report its first invalid record, if any."""
    return deliveries.validate_files(read_table(spark, data_dir, "trip_lines"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that each fleet added, removed or moved from one month to the next."""
    return deliveries.detect_schema_drift(read_table(spark, data_dir, "trip_lines"))


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download attempt returned a loadable file and whether it duplicates an earlier one."""
    return downloads.audit_downloads(read_table(spark, data_dir, "trip_downloads"))


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's direct entry count, and its recursive file count and size."""
    entries = read_table(spark, data_dir, "dir_entries")
    return folders.summarise_folders(
        entries.withColumn("size_bytes", zeroifnull(length("content")).cast("bigint"))
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivered files are missing, stale, incomplete or duplicated in the stored table."""
    return loads.reconcile(
        read_table(spark, data_dir, "trip_lines"),
        read_table(spark, data_dir, "trip_history"),
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's expected monthly files that were neither delivered nor loaded."""
    delivered = read_table(spark, data_dir, "trip_lines").select("file_path")
    return loads.find_missing_months(
        delivered.union(read_table(spark, data_dir, "trip_history").select("file_path"))
    )


def index_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row index ranges that interrupted loads dropped or duplicated."""
    return loads.find_index_gaps(read_table(spark, data_dir, "trip_history"))


def out_of_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each loaded file that fall outside the month in its name."""
    return loads.count_out_of_month_trips(read_table(spark, data_dir, "trip_history"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, range and mean of each trip column."""
    return profiles.profile_columns(read_table(spark, data_dir, "trip_history"))


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each trip column, per loaded month and overall."""
    return profiles.estimate_distinct_counts(
        read_table(spark, data_dir, "trip_history")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of distance, fare, tip and total per loaded month."""
    return profiles.approx_quantiles(read_table(spark, data_dir, "trip_history"))


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of categorical columns between consecutive loaded months."""
    return profiles.compute_value_drift(read_table(spark, data_dir, "trip_history"))


def trip_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that violate data quality rules, with one row per violation."""
    return quality.find_rule_violations(read_table(spark, data_dir, "trip_history"))


def orphan_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone IDs referenced by trips but missing from the lookup table."""
    trips = read_table(spark, data_dir, "trip_history")
    zones = read_table(spark, data_dir, "zone_lookup")
    return quality.find_orphan_zone_ids(trips, zones)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fares that are outliers for their route."""
    return quality.find_fare_outliers(read_table(spark, data_dir, "trip_history"))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duplicate trips, each with the position of its first occurrence."""
    return copies.duplicate_trips(read_table(spark, data_dir, "trip_history"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it cancels, if any."""
    return copies.match_refunds(read_table(spark, data_dir, "trip_history"))


def resent_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate records of trips that were resent with clock drift."""
    return copies.resent_trip_groups(read_table(spark, data_dir, "trip_history"))
