"""Parquet exports. Each overwrites its previous output and returns a DataFrame read from the written files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, day, lit, year

from tripdock.functions.nulls import all_not_null
from tripdock.functions.times import month_label, pickup_date
from tripdock.operators.columns import with_constant
from tripdock.operators.replays import count_distinct_rows
from tripdock.schema import PICKUP
from tripdock.sinks.parquet import write_parquet

UNKNOWN_MONTH = "unknown"


def export_with_month(df: DataFrame, month: int, output_path: str) -> DataFrame:
    """Write a DataFrame with the run's ``month`` as a constant column. The month's range isn't validated."""
    return write_parquet(with_constant(df, "month", month), output_path)


def export_by_pickup_month(trips: DataFrame, output_path: str) -> DataFrame:
    """Write trips partitioned by ``pickup_month``, so late-arriving and misdated trips are stored by event time."""
    month = coalesce(month_label(col(PICKUP)), lit(UNKNOWN_MONTH))
    return write_parquet(
        trips.withColumn("pickup_month", month), output_path, ["pickup_month"]
    )


def daily_rides(trips: DataFrame) -> DataFrame:
    """Return ``year``, ``month``, ``day`` and ``num_rides`` per pickup date, counting each source position once."""
    daily_counts = count_distinct_rows(
        trips.filter(all_not_null(PICKUP)).withColumn("date", pickup_date()), "date"
    )
    columns = {
        "year": year("date"),
        "month": F.month("date"),
        "day": day("date"),
        "num_rides": col("count"),
    }
    return daily_counts.select(
        *(value.cast("bigint").alias(name) for name, value in columns.items())
    )


def export_daily_rides(trips: DataFrame, output_path: str) -> DataFrame:
    """Write :func:`daily_rides` partitioned by year and month."""
    return write_parquet(daily_rides(trips), output_path, ["year", "month"])
