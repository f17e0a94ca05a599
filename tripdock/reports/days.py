"""Daily trip reports, grouped by local (wall-clock) pickup date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    shiftright,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tripdock.functions.nulls import all_not_null
from tripdock.functions.times import epoch_micros, pickup_date
from tripdock.operators.joins import Lookup
from tripdock.operators.replays import deduplicate_by_position
from tripdock.operators.windows import BandedWindow
from tripdock.schema import DROPOFF, PICKUP, POSITION_COLUMNS, ROUTE_COLUMNS
from tripdock.workspace import materialize

# Each window band spans 2**28 microseconds, about 4.5 minutes.
_BAND_BITS = 28


def longest_trip_per_day(trips: DataFrame) -> DataFrame:
    """Return the longest trip by distance for each date, breaking ties by earliest file position.

    Daily maximums are computed first, so only the rows that match one are compared in full.
    """
    dated_trips = trips.filter(all_not_null(PICKUP, "trip_distance")).withColumn(
        "pickup_date", pickup_date()
    )
    max_distances = dated_trips.groupBy("pickup_date").agg(
        F.max("trip_distance").alias("trip_distance")
    )
    longest_trips = Lookup.computed(
        max_distances, ["pickup_date", "trip_distance"]
    ).join(dated_trips, "left_semi")
    first_trip = F.min(
        struct(*POSITION_COLUMNS, "trip_distance", *ROUTE_COLUMNS, "total_amount")
    )
    return (
        longest_trips.groupBy("pickup_date")
        .agg(first_trip.alias("trip"))
        .select("pickup_date", "trip.*")
    )


def zone_daily_trend(trips: DataFrame) -> DataFrame:
    """Return daily trip counts per pickup zone with a 7-day moving average, week-over-week change and running total.

    Dates without trips are omitted. The windows run over daily counts, so each zone's partition has at most one row
    per calendar date.
    """
    daily_counts = (
        trips.filter(all_not_null("pulocationid", PICKUP))
        .groupBy("pulocationid", pickup_date().alias("pickup_date"))
        .agg(count("*").alias("trips"))
    )
    date_window = Window.partitionBy("pulocationid").orderBy(unix_date("pickup_date"))
    return daily_counts.withColumns(
        {
            "mean_7_days": F.sum("trips").over(date_window.rangeBetween(-6, 0)) / 7,
            "week_change": col("trips")
            - zeroifnull(F.sum("trips").over(date_window.rangeBetween(-7, -7))),
            "running_trips": F.sum("trips").over(date_window),
        }
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each date's maximum concurrent trips at any pickup (``peak_trips``) and its first time (``peak_at``).

    Uses a sweep line: each trip contributes +1 at pickup and -1 at dropoff. The deltas are summed per timestamp, and
    their global running sum is the number of active trips.
    """
    intervals = deduplicate_by_position(
        trips.filter(col(DROPOFF) > col(PICKUP)), PICKUP, DROPOFF
    )
    is_pickup = col("end") == PICKUP
    deltas = (
        intervals.unpivot([], [PICKUP, DROPOFF], "end", "instant")
        .groupBy("instant")
        .agg(
            F.sum(when(is_pickup, 1).otherwise(-1)).alias("change"),
            bool_or(is_pickup).alias("has_pickup"),
        )
    )
    time_window = BandedWindow(
        [], ["instant"], shiftright(epoch_micros(col("instant")), _BAND_BITS)
    )
    active_counts = time_window.with_running_sum(
        materialize(deltas), "under_way", col("change")
    ).filter("has_pickup")
    peak = F.min(struct((-col("under_way")).alias("negated"), "instant"))
    return active_counts.groupBy(col("instant").cast("date").alias("pickup_date")).agg(
        (-peak["negated"]).alias("peak_trips"), peak["instant"].alias("peak_at")
    )
