"""Anomaly scoring for trips with unusual combinations of time, distance, route and charges."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    hour,
    least,
    lit,
    log,
    log1p,
    signum,
)

from tripdock.functions.nulls import all_not_null
from tripdock.functions.times import trip_duration_seconds
from tripdock.operators.joins import Lookup
from tripdock.operators.replays import deduplicate_by_position
from tripdock.schema import CHARGE_COLUMNS, PICKUP, POSITION_COLUMNS, ROUTE_COLUMNS
from tripdock.workspace import stage_as_parquet

FACTORS = (
    "distance",
    "duration",
    "fare",
    "tip",
    "billing_gap",
    "route_length",
    "route_rarity",
    "hour_rarity",
)

# Added to every variance, so that a factor that is constant in normal trips can't produce an infinite score.
_VARIANCE_FLOOR = 0.05**2

# With normally distributed factors, about 0.1% of trips score above this threshold.
_TYPICAL_SCORE = 5.1


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return each deduplicated trip's ``anomaly_score`` and its most anomalous factor, ``main_factor``.

    The score is the Mahalanobis distance of the trip's ``FACTORS`` from the fitted mean, typically 2 to 3. A long trip
    with a high fare is therefore normal, while a short one with the same fare isn't. The model is fitted twice: on all
    trips, then without the outliers from the first fit, which would otherwise mask each other. Null factors are
    imputed with the mean.
    """
    features_df = _with_anomaly_factors(trips)
    model = _Normal.fit(features_df)
    model = _Normal.fit(model.score(features_df), f"anomaly_score <= {_TYPICAL_SCORE}")
    return model.score(features_df).select(
        *POSITION_COLUMNS, "anomaly_score", "main_factor"
    )


@dataclass(frozen=True)
class _Normal:
    """A multivariate normal model of the factors, defined by its mean and precision (inverse covariance) matrix."""

    mean: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, features_df: DataFrame, condition: str = "true") -> "_Normal":
        """Estimate the parameters in one pass over the trips that have no null factors and satisfy ``condition``."""
        size = len(FACTORS)
        rows, columns = np.triu_indices(size)
        products = [
            f"{FACTORS[row]} * {FACTORS[column]}"
            for row, column in zip(rows, columns, strict=True)
        ]
        averages = ", ".join(f"avg({term})" for term in [*FACTORS, *products])
        # Group by the condition: with a filter, predicate pushdown would duplicate every term of the score many times.
        groups = (
            features_df.filter(all_not_null(*FACTORS))
            .groupBy(expr(condition))
            .agg(expr(f"array({averages})"))
        )
        moments = np.array(
            dict(groups.collect()).get(True, [0.0] * (size + len(products)))
        )
        mean = moments[:size]
        second_moments = np.zeros((size, size))
        second_moments[rows, columns] = second_moments[columns, rows] = moments[size:]
        return cls(
            mean,
            np.linalg.inv(
                second_moments - np.outer(mean, mean) + _VARIANCE_FLOOR * np.eye(size)
            ),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the ``anomaly_score`` and ``main_factor`` columns."""
        deviations = []
        weighted_deviations = []
        z_scores = []
        for index, name in enumerate(FACTORS):
            weights = zip(FACTORS, self.precision[index], strict=True)
            deviations.append(
                f"zeroifnull({name} - {self.mean[index]}D) AS {name}_offset"
            )
            weighted_deviations.append(
                " + ".join(f"{other}_offset * {weight}D" for other, weight in weights)
                + f" AS {name}_pull"
            )
            # Absolute z-score of this factor, conditional on the other factors.
            z_scores.append(
                f"struct(abs({name}_pull) / sqrt({self.precision[index, index]}D), '{name}' AS factor)"
            )
        squared_distance = " + ".join(
            f"{name}_offset * {name}_pull" for name in FACTORS
        )
        return (
            features_df.selectExpr("*", *deviations)
            .selectExpr("*", *weighted_deviations)
            .selectExpr("*", f"sqrt(abs({squared_distance})) AS anomaly_score")
            .selectExpr("*", f"greatest({', '.join(z_scores)}).factor AS main_factor")
        )


def _with_anomaly_factors(trips: DataFrame) -> DataFrame:
    """Compute log-scaled trip features and join statistics per route and per pickup zone and hour."""
    billing_gap = col("total_amount") - sum(
        coalesce(name, lit(0.0)) for name in CHARGE_COLUMNS
    )
    features = {
        "hour": hour(PICKUP),
        "distance": _signed_log(col("trip_distance")),
        "duration": _signed_log(trip_duration_seconds() / 60),
        "fare": _signed_log(col("fare_amount")),
        "tip": _signed_log(col("tip_amount")),
        "billing_gap": _signed_log(billing_gap),
    }
    features_df = stage_as_parquet(
        deduplicate_by_position(trips.withColumns(features), *ROUTE_COLUMNS, *features)
    )
    route_stats = features_df.groupBy(*ROUTE_COLUMNS).agg(
        avg("distance").alias("route_length"), (-log(count("*"))).alias("route_rarity")
    )
    hour_share = col("count") / F.sum("count").over(Window.partitionBy("pulocationid"))
    hour_stats = (
        features_df.groupBy("pulocationid", "hour")
        .count()
        .withColumn("hour_rarity", -log(hour_share))
    )
    with_route_stats = Lookup.computed(route_stats, ROUTE_COLUMNS).join(
        features_df, "left"
    )
    return Lookup.computed(hour_stats.drop("count"), ["pulocationid", "hour"]).join(
        with_route_stats, "left"
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(least(F.abs(value), lit(1e300)))
