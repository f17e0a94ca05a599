"""Queries that run the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripdock.models import anomalies, demand, trips
from tripdock.tables import read_table

TRAINING_CUTOFF = date(2020, 12, 1)
FORECAST_START = date(2020, 12, 18)


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the durations of trips on or after ``cutoff``, training on earlier trips."""
    return trips.predict_durations(read_table(spark, data_dir, "trip_history"), cutoff)


def tip_likelihood_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the tip probability of card-paid trips on or after ``cutoff``, training on earlier trips."""
    return trips.predict_tipping(read_table(spark, data_dir, "trip_history"), cutoff)


def impute_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the payment type where it is missing, and for every fifth ``row_index`` as a holdout set."""
    return trips.impute_payment_types(
        read_table(spark, data_dir, "trip_history"), col("row_index") % 5 == 0
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return demand.cluster_zones(read_table(spark, data_dir, "trip_history"))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily pickups per zone for the two weeks from ``start``."""
    return demand.forecast_demand(read_table(spark, data_dir, "trip_history"), start)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip from its time, distance, route and charges."""
    return anomalies.score_anomalies(read_table(spark, data_dir, "trip_history"))
