"""Reports on routes and the zone graph they form. A route is a pair of non-null pickup and dropoff zones."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    inline,
    lit,
    split,
    when,
)

from tripdock.functions.nulls import all_not_null
from tripdock.functions.times import trip_duration_seconds
from tripdock.operators.graphs import page_rank, shortest_paths
from tripdock.operators.quantiles import exact_percentiles
from tripdock.schema import ROUTE_COLUMNS
from tripdock.workspace import materialize

# A frequent-items sketch that tracks m items has a count error below 3.5 / m of the total row count.
_SKETCH_ERROR_FACTOR = 3.5


def route_counts(trips: DataFrame) -> DataFrame:
    """Count the ``trips`` on each route."""
    return (
        trips.filter(all_not_null(*ROUTE_COLUMNS))
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("trips"))
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every route with at least ``min_share`` of all trips, and none with less than half that share.

    A single scan builds a fixed-size mergeable sketch, avoiding a shuffle by route. The error in ``trips_estimate``
    is less than ``min_share / 4`` of all trips; ``total_trips`` is exact.
    """
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / (min_share / 4))
    sketch = trips.filter(all_not_null(*ROUTE_COLUMNS)).agg(
        call_function(
            "approx_top_k",
            concat_ws(" ", *ROUTE_COLUMNS),
            lit(max_items_tracked),
            lit(max_items_tracked),
        ).alias("routes"),
        count("*").alias("total_trips"),
    )
    zone_ids = split("item", " ").cast("array<bigint>")
    return (
        sketch.select(inline("routes"), "total_trips")
        .filter(col("count") >= 0.75 * min_share * col("total_trips"))
        .select(
            zone_ids[0].alias(ROUTE_COLUMNS[0]),
            zone_ids[1].alias(ROUTE_COLUMNS[1]),
            col("count").alias("trips_estimate"),
            "total_trips",
        )
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count and exact p50, p90 and p99 duration in seconds, ignoring trips under a second."""
    percentiles = {f"p{percent}_seconds": percent for percent in (50, 90, 99)}
    return exact_percentiles(
        _route_durations(trips), ROUTE_COLUMNS, "seconds", percentiles
    ).withColumnRenamed("count", "trips")


def zone_flow_rank(trips: DataFrame) -> DataFrame:
    """Compute each zone's ``departures``, ``arrivals`` and PageRank ``score``.

    The score is the zone's share of visits in a random walk weighted by trip count, with a reset probability of 0.15.
    """
    edges = materialize(route_counts(trips).toDF("source", "target", "weight"))
    endpoints = edges.unpivot("weight", ["source", "target"], "side", "node")
    traffic = endpoints.groupBy("node").agg(
        F.sum(when(col("side") == "source", col("weight")).otherwise(0)).alias(
            "departures"
        ),
        F.sum(when(col("side") == "target", col("weight")).otherwise(0)).alias(
            "arrivals"
        ),
    )
    return (
        page_rank(edges).join(traffic, "node").withColumnRenamed("node", "locationid")
    )


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting each route by its median duration.

    Returns ``from_zone``, ``to_zone``, ``travel_seconds`` and ``legs``. Unreachable pairs are omitted.
    """
    interzone_durations = _route_durations(trips).filter(
        col(ROUTE_COLUMNS[0]) != col(ROUTE_COLUMNS[1])
    )
    medians = exact_percentiles(
        interzone_durations, ROUTE_COLUMNS, "seconds", {"median": 50}
    ).select(*ROUTE_COLUMNS, "median")
    paths = shortest_paths(materialize(medians.toDF("source", "target", "weight")))
    return paths.toDF("from_zone", "to_zone", "travel_seconds", "legs")


def _route_durations(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(all_not_null(*ROUTE_COLUMNS))
        .select(*ROUTE_COLUMNS, trip_duration_seconds().alias("seconds"))
        .filter(col("seconds") >= 1)
    )
