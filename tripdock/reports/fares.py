"""Fare and tip reports by trip distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

# Maps each band to its inclusive upper bound in miles.
DISTANCE_BANDS = {"up_to_1": 1, "1_to_3": 3, "3_to_7": 7, "7_to_10": 10}


def distance_band(miles: Column) -> Column:
    """Return the first matching band in ``DISTANCE_BANDS``, ``over_10`` if none matches, or ``unknown`` for null."""
    band = when(miles.isNull(), "unknown")
    for name, max_miles in DISTANCE_BANDS.items():
        band = band.when(miles <= max_miles, name)
    return band.otherwise("over_10")


def distance_band_summary(trips: DataFrame) -> DataFrame:
    """Compute ``trips``, ``tipped_trips``, ``mean_fare`` and ``mean_tip`` per distance ``band`` and payment type."""
    return trips.groupBy(
        distance_band(col("trip_distance")).alias("band"), "payment_type"
    ).agg(
        count("*").alias("trips"),
        count_if(col("tip_amount") > 0).alias("tipped_trips"),
        avg("fare_amount").alias("mean_fare"),
        avg("tip_amount").alias("mean_tip"),
    )
