"""Trip-level predictions of duration, tipping and payment type. Replayed rows are deduplicated for every model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
)

from tripdock.functions.nulls import all_not_null
from tripdock.functions.times import pickup_date, trip_duration_seconds
from tripdock.models.linear import (
    MAX_ITERATIONS,
    pickup_features,
    fit_predict_logistic,
    fit_predict_ridge,
)
from tripdock.operators.replays import deduplicate_by_position
from tripdock.schema import PICKUP, POSITION_COLUMNS

CARD_PAYMENT_TYPE = 1
MIN_SECONDS, MAX_SECONDS = 60, 10_800
MAX_MILES = 100

# Fall back to five minutes per mile when there is no training data.
_DEFAULT_SECONDS_PER_MILE = 300


def predict_durations(
    trips: DataFrame, cutoff: date, iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Train on valid trips before ``cutoff``; return ``actual_seconds`` and ``predicted_seconds`` for later ones.

    The target is log seconds per mile, so zone, hour, rate code and trip distance have multiplicative effects.
    """
    miles = col("trip_distance")
    seconds = col("actual_seconds")
    features = pickup_features() | {"tariff": col("ratecodeid")}
    valid_trips = trips.withColumn("actual_seconds", trip_duration_seconds()).filter(
        (miles > 0) & (miles <= MAX_MILES) & seconds.between(MIN_SECONDS, MAX_SECONDS)
    )
    train_df, test_df = _train_test_split(
        valid_trips,
        pickup_date() < lit(cutoff),
        features,
        "trip_distance",
        "actual_seconds",
    )
    train_df = train_df.withColumn("label", log(seconds) - log(miles))
    scored = fit_predict_ridge(
        train_df, test_df, features, ridge=2.0, iterations=iterations
    )
    estimate = miles * coalesce(exp("prediction"), lit(_DEFAULT_SECONDS_PER_MILE))
    clipped = least(greatest(estimate, lit(MIN_SECONDS)), lit(MAX_SECONDS))
    return scored.select(*POSITION_COLUMNS, seconds, clipped.alias("predicted_seconds"))


def predict_tipping(
    trips: DataFrame, cutoff: date, iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Train on card-paid trips before ``cutoff``; return ``tipped`` and its ``probability`` for later ones."""
    features = pickup_features()
    card_trips = (
        trips.filter(
            (col("payment_type") == CARD_PAYMENT_TYPE) & (col("fare_amount") > 0)
        )
        .filter(all_not_null(PICKUP, "tip_amount"))
        .withColumn("tipped", col("tip_amount") > 0)
    )
    train_df, test_df = _train_test_split(
        card_trips, pickup_date() < lit(cutoff), features, "tipped"
    )
    train_df = train_df.withColumn("label", col("tipped").cast("int"))
    scored = fit_predict_logistic(
        train_df, test_df, features, ridge=2.0, iterations=iterations
    )
    return scored.select(
        *POSITION_COLUMNS,
        "tipped",
        coalesce(get("probabilities", 1), lit(0.0)).alias("probability"),
    )


def impute_payment_types(
    trips: DataFrame, is_holdout: Column, iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return a ``predicted_type`` for trips with no payment type and for validation rows matching ``is_holdout``.

    Each payment code in the training data is a separate class. The prediction is null only if there is no training data.
    """
    # Meters record tips only for card payments, which makes the tip the strongest predictor.
    features = pickup_features() | {"tip": col("tip_amount") != 0}
    is_training = col("payment_type").isNotNull() & ~is_holdout
    train_df, test_df = _train_test_split(trips, is_training, features, "payment_type")
    type_counts = (
        trips.filter(is_training)
        .groupBy("payment_type")
        .count()
        .orderBy(desc("count"), "payment_type")
    )
    codes = lit([row["payment_type"] for row in type_counts.collect()]).cast(
        "array<bigint>"
    )
    label = array_position(codes, col("payment_type")) - 1
    scored = fit_predict_logistic(
        train_df.withColumn("label", label),
        test_df,
        features,
        ridge=4.0,
        iterations=iterations,
    )
    probabilities = col("probabilities")
    predicted_type = get(
        codes, array_position(probabilities, array_max(probabilities)).cast("int") - 1
    )
    return scored.select(
        *POSITION_COLUMNS, "payment_type", predicted_type.alias("predicted_type")
    )


def _train_test_split(
    trips: DataFrame, is_training: Column, features: dict[str, Column], *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split trips into deduplicated training and test sets with the given ``features`` and ``columns``."""
    features_df = trips.withColumns(features)
    is_training = is_training.eqNullSafe(True)
    return (
        deduplicate_by_position(features_df.filter(is_training), *features, *columns),
        deduplicate_by_position(features_df.filter(~is_training), *features, *columns),
    )
