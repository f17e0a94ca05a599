"""Linear models over trip features.

All features are categorical or binned, so training rows are first aggregated in one pass into weighted *cells*, one
per distinct feature combination. The optimizer iterates over the cells, whose number doesn't grow with the trip count.
Features are hashed to a fixed width, so null and unseen values need no special handling.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    weekday,
    when,
)

from tripdock.schema import PICKUP
from tripdock.workspace import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

_NUM_HASH_FEATURES = 1 << 13
_TOLERANCE = 1e-4


def pickup_features() -> dict[str, Column]:
    """Return the features available at pickup: zone, time, vendor and approximate distance."""
    hour = F.hour(PICKUP)
    is_weekend = weekday(PICKUP) >= 5
    return {
        "zone": col("pulocationid"),
        "hour": hour,
        "weekend_hour": when(is_weekend, hour),
        "vendor": col("vendorid"),
        "log_miles": F.round(
            F.log(least(greatest("trip_distance", lit(0.1)), lit(100.0))), 1
        ),
    }


def fit_predict_ridge(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    ridge: float,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a ridge regression on ``label`` and add ``prediction`` to ``test_df`` (null if ``train_df`` is empty).

    ``ridge`` is roughly the row count at which a category's coefficient is shrunk by half. If the fit doesn't converge
    within ``iterations``, a warning is logged and the model is still used.
    """
    cells = materialize(
        train_df.groupBy(*features).agg(
            avg("label").alias("label"), count("*").alias("weight")
        )
    )
    total_weight, min_label, max_label = cells.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).collect()[0]
    if min_label == max_label:
        return test_df.withColumn("prediction", lit(min_label).cast("double"))
    hasher = _build_feature_hasher(cells, features)
    model = LinearRegression(
        solver="l-bfgs", **_fit_options(ridge / total_weight, iterations)
    ).fit(hasher.transform(cells))
    _check_convergence(model.summary.totalIterations, iterations)
    return model.transform(hasher.transform(test_df))


def fit_predict_logistic(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    ridge: float,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a logistic regression on ``label`` (a zero-based index) and add per-class ``probabilities`` to ``test_df``.

    If the training data is empty or contains only class 0, that class gets probability 1.
    """
    cells = materialize(
        train_df.groupBy(*features, "label").agg(count("*").alias("weight"))
    )
    total_weight, max_label = cells.agg(F.sum("weight"), F.max("label")).collect()[0]
    if not max_label:
        return test_df.withColumn("probabilities", array(lit(1.0)))
    hasher = _build_feature_hasher(cells, features)
    model = LogisticRegression(**_fit_options(ridge / total_weight, iterations)).fit(
        hasher.transform(cells)
    )
    _check_convergence(model.summary.totalIterations, iterations)
    # Clear the training summary: it would pull the SparkSession, which isn't always serializable, into every task.
    model._java_obj.setSummary(test_df.sparkSession._jvm.scala.Option.empty())
    return model.transform(hasher.transform(test_df)).withColumn(
        "probabilities", vector_to_array(col("probability"))
    )


def _build_feature_hasher(cells: DataFrame, features: Sequence[str]) -> FeatureHasher:
    """Build a hasher that treats double columns as numeric and all others as categorical."""
    categorical_cols = [
        name
        for name, data_type in cells.dtypes
        if name in features and data_type != "double"
    ]
    return FeatureHasher(
        inputCols=list(features),
        categoricalCols=categorical_cols,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )


def _check_convergence(iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        log.warning("The model hadn't converged after %d iterations", max_iterations)


def _fit_options(penalty: float, iterations: int) -> dict:
    return {
        "weightCol": "weight",
        "regParam": penalty,
        "standardization": False,
        "maxIter": iterations,
        "tol": _TOLERANCE,
    }
