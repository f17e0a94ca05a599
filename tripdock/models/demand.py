"""Pickup zone demand models: clustering by hourly profile and forecasting daily pickups."""

import logging
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tripdock.functions.nulls import all_not_null
from tripdock.functions.times import pickup_date
from tripdock.operators.replays import count_distinct_rows
from tripdock.schema import PICKUP
from tripdock.workspace import materialize

log = logging.getLogger(__name__)

_HOURS_PER_DAY = 24

# Weekly exponential decay factors for the current demand level and the long-term demand pattern.
_LEVEL_DECAY = 0.7
_PATTERN_DECAY = 0.97

# Prior strength: the weighted trip count at which a zone's trend and weekday pattern weigh as much as the global ones.
_PRIOR_TRIPS = 500


def cluster_zones(
    trips: DataFrame,
    num_clusters: int = 4,
    min_trips: int = 20,
    max_iterations: int = 50,
) -> DataFrame:
    """Cluster pickup zones by their share of trips in each hour of the day, using k-means.

    Returns one row per zone with ``trips``, ``cluster_id`` (ordered by each cluster's lowest zone ID) and ``distance``
    to the centroid. Clusters are initialized by each zone's peak period of the day rather than at random, so the result
    is deterministic and never worse than that grouping. Fewer than ``num_clusters`` clusters are returned only if there
    are fewer distinct profiles.
    """
    zones = materialize(_build_hourly_profiles(trips, min_trips))
    k = min(num_clusters, zones.select("profile").distinct().count())
    periods = np.array_split(range(_HOURS_PER_DAY), min(num_clusters, _HOURS_PER_DAY))
    period_counts = array(
        *(expr(" + ".join(f"hours[{hour}]" for hour in period)) for period in periods)
    )
    label = array_position(period_counts, array_max(period_counts))
    means = _compute_centroids(zones, label)
    iteration = 0
    while means:
        centroids = list(means.values())
        while len(centroids) < k:
            centroids.append(
                zones.orderBy(
                    desc(array_min(_centroid_distances(centroids))), "pulocationid"
                ).first()["profile"]
            )
        label = array_position(
            _centroid_distances(centroids), array_min(_centroid_distances(centroids))
        )
        means = _compute_centroids(zones, label)
        iteration = iteration + 1
        if len(means) == k and np.allclose(list(means.values()), centroids):
            break
        if len(means) == k and iteration >= max_iterations:
            log.warning(
                "The clusters were still moving after %d refinements", iteration
            )
            break

    cluster_id = array_position(lit(list(means)).cast("array<bigint>"), label) - 1
    distance = get(
        _centroid_distances(list(means.values())), col("cluster_id").cast("int")
    )
    clustered = zones.withColumn("cluster_id", cluster_id)
    return clustered.select(
        "pulocationid", "trips", "cluster_id", distance.alias("distance")
    )


def forecast_demand(trips: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Forecast each zone's daily pickups for ``days`` days from ``start``, training only on earlier dates.

    Returns ``actual_trips`` and ``predicted_trips`` per date for each zone with training data. The forecast is the
    product of recent global weekly demand and the zone's long-term share, trend and weekday share. For zones with few
    trips, the trend and weekday share are shrunk toward the global values.
    """
    valid_trips = trips.filter(all_not_null("pulocationid", PICKUP)).withColumn(
        "pickup_date", pickup_date()
    )
    daily_counts = materialize(
        count_distinct_rows(valid_trips, "pulocationid", "pickup_date")
    )
    weeks_ago = floor((datediff(lit(start), "pickup_date") - 1) / 7)
    long_term_count = col("count") * F.pow(_PATTERN_DECAY, weeks_ago)
    by_weekday = [
        F.sum(when(F.weekday("pickup_date") == weekday, long_term_count).otherwise(0))
        for weekday in range(7)
    ]
    history_aggs = [
        F.sum(col("count") * F.pow(_LEVEL_DECAY, weeks_ago)).alias("recent"),
        F.sum(long_term_count).alias("lasting"),
        array(*by_weekday).alias("weekdays"),
    ]
    train_df = daily_counts.filter(col("pickup_date") < lit(start))
    global_stats = train_df.agg(
        struct(*history_aggs, (F.max(weeks_ago) + 1).alias("weeks"))
    ).scalar()

    weekday = F.weekday("pickup_date")
    city = col("city")
    weighted_weeks = (1 - F.pow(_LEVEL_DECAY, city["weeks"])) / (1 - _LEVEL_DECAY)
    expected_recent = city["recent"] * try_divide("lasting", city["lasting"])
    trend = (col("recent") + _PRIOR_TRIPS) / (expected_recent + _PRIOR_TRIPS)
    prior_trips = _PRIOR_TRIPS * try_divide(city["weekdays"][weekday], city["lasting"])
    weekday_share = (col("weekdays")[weekday] + prior_trips) / (
        col("lasting") + _PRIOR_TRIPS
    )
    forecast = coalesce(
        expected_recent / weighted_weeks * trend * weekday_share, lit(0.0)
    )
    return (
        train_df.groupBy("pulocationid")
        .agg(*history_aggs)
        .withColumn("city", global_stats)
        .withColumn(
            "pickup_date",
            explode(sequence(lit(start), lit(start + timedelta(days - 1)))),
        )
        .join(
            daily_counts.filter(col("pickup_date") >= lit(start)),
            ["pulocationid", "pickup_date"],
            "left",
        )
        .select(
            "pulocationid",
            "pickup_date",
            zeroifnull("count").alias("actual_trips"),
            forecast.alias("predicted_trips"),
        )
    )


def _build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    valid_trips = trips.filter(all_not_null("pulocationid", PICKUP))
    hourly_counts = valid_trips.groupBy(
        "pulocationid", F.hour(PICKUP).alias("hour")
    ).count()
    counts = [
        expr(f"sum(if(hour = {hour}, count, 0))") for hour in range(_HOURS_PER_DAY)
    ]
    zones = hourly_counts.groupBy("pulocationid").agg(
        F.sum("count").alias("trips"), array(*counts).alias("hours")
    )
    profile = transform("hours", lambda count: count / col("trips"))
    return zones.filter(col("trips") >= min_trips).withColumn("profile", profile)


def _compute_centroids(zones: DataFrame, label: Column) -> dict[int, list[float]]:
    """Return the mean profile of each non-empty cluster, keyed by label and ordered by lowest zone ID."""
    mean = array(*(expr(f"avg(profile[{hour}])") for hour in range(_HOURS_PER_DAY)))
    rows = (
        zones.groupBy(label.alias("label"))
        .agg(mean.alias("mean"), F.min("pulocationid").alias("first"))
        .collect()
    )
    return {
        row["label"]: row["mean"] for row in sorted(rows, key=lambda row: row["first"])
    }


def _centroid_distances(centroids: list[list[float]]) -> Column:
    """Return the Euclidean distance from a zone's profile to each centroid."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{share}D' for share in centroid)})"
        for centroid in centroids
    )
    squared_diffs = "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return expr(
        f"transform(cast(array({centroids_sql}) AS array<array<double>>), centre -> {distance})"
    )
