"""Data quality checks for stored trips that have valid types but implausible values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from tripdock.functions.nulls import all_not_null
from tripdock.operators.joins import Lookup
from tripdock.operators.quantiles import exact_percentiles
from tripdock.operators.replays import deduplicate_by_position
from tripdock.schema import CHARGE_COLUMNS, DROPOFF, PICKUP, ROUTE_COLUMNS

_AMOUNT_TOLERANCE = 0.005


def quality_rules() -> dict[str, Column]:
    """Return the violation condition for each rule. A condition that evaluates to null is not a violation."""
    pickup = col(PICKUP)
    dropoff = col(DROPOFF)
    total = col("total_amount")
    expected_total = sum(coalesce(name, lit(0.0)) for name in CHARGE_COLUMNS)
    return {
        "missing_time": pickup.isNull() | dropoff.isNull(),
        "not_forward": dropoff <= pickup,
        "no_distance": col("trip_distance") <= 0,
        "no_passengers": col("passenger_count") <= 0,
        "negative_total": total < 0,
        "total_mismatch": F.abs(total - expected_total) > _AMOUNT_TOLERANCE,
    }


def find_rule_violations(
    trips: DataFrame, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Return one row per trip and violated ``rule_name``. Only violations are shuffled, to deduplicate replays."""
    violated_rules = array(
        *(
            when(condition, name)
            for name, condition in (rules or quality_rules()).items()
        )
    )
    violations = trips.withColumn("rule_name", explode(violated_rules)).filter(
        col("rule_name").isNotNull()
    )
    return deduplicate_by_position(violations, "rule_name")


def find_orphan_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``trips``, ``files`` and the first and last pickup per ``side`` and zone ID missing from the lookup."""
    endpoints = trips.select(
        "file_path",
        PICKUP,
        col("pulocationid").alias("pickup"),
        col("dolocationid").alias("dropoff"),
    ).unpivot(["file_path", PICKUP], ["pickup", "dropoff"], "side", "locationid")
    zone_lookup = Lookup.computed(zones.select("locationid"), ["locationid"])
    orphans = zone_lookup.join(
        endpoints.filter(all_not_null("locationid")), "left_anti"
    )
    return orphans.groupBy("side", "locationid").agg(
        count("*").alias("trips"),
        count_distinct("file_path").alias("files"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def find_fare_outliers(
    trips: DataFrame, iqr_factor: float = 3.0, min_trips: int = 4
) -> DataFrame:
    """Return positive fares more than ``iqr_factor`` interquartile ranges outside their route's exact quartiles."""
    fare = col("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    fares = trips.filter(all_not_null(*ROUTE_COLUMNS)).filter(fare > 0)
    deduped_fares = deduplicate_by_position(fares, *ROUTE_COLUMNS, "fare_amount")
    quartiles = exact_percentiles(
        deduped_fares, ROUTE_COLUMNS, "fare_amount", {"q1": 25, "q3": 75}
    )
    routes = Lookup.computed(
        quartiles.filter(col("count") >= min_trips).drop("count"), ROUTE_COLUMNS
    )
    outliers = routes.join(fares).filter(
        (fare > q3 + iqr_factor * (q3 - q1)) | (fare < q1 - iqr_factor * (q3 - q1))
    )
    return deduplicate_by_position(outliers, *ROUTE_COLUMNS, "fare_amount", "q1", "q3")
