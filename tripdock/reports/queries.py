"""Run reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripdock.reports import days, fares, routes, samples, zones
from tripdock.tables import read_table


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with its pickup and dropoff borough and zone names."""
    return zones.trips_with_zones(*_trips_and_zones(spark, data_dir))


def zone_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts, revenue and tips by pickup zone and month."""
    return zones.zone_monthly_revenue(*_trips_and_zones(spark, data_dir))


def borough_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and revenue by borough pair, with subtotals and a grand total."""
    return zones.borough_flows(*_trips_and_zones(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent dropoff zones for each pickup zone."""
    return zones.top_destinations(*_trips_and_zones(spark, data_dir))


def longest_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's longest trip by distance."""
    return days.longest_trip_per_day(read_table(spark, data_dir, "trip_history"))


def zone_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pickups per zone with a 7-day moving average, week-over-week change and running total."""
    return days.zone_daily_trend(read_table(spark, data_dir, "trip_history"))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return days.peak_concurrent_trips(read_table(spark, data_dir, "trip_history"))


def distance_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, fares and tips by distance band and payment type."""
    return fares.distance_band_summary(read_table(spark, data_dir, "trip_history"))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip durations for each route."""
    return routes.duration_percentiles(read_table(spark, data_dir, "trip_history"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all trips, with approximate counts."""
    return routes.frequent_routes(read_table(spark, data_dir, "trip_history"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the graph of observed trips."""
    return routes.zone_flow_rank(read_table(spark, data_dir, "trip_history"))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all zones over the observed routes."""
    return routes.zone_travel_times(read_table(spark, data_dir, "trip_history"))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% stratified sample that includes every pickup zone."""
    return samples.stratified_sample(read_table(spark, data_dir, "trip_history"))


def _trips_and_zones(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trip_history"), read_table(
        spark, data_dir, "zone_lookup"
    )
