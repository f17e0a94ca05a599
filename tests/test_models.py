"""Evaluate the models on held-out trips against simple baselines."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, concat, count, lit, to_timestamp_ntz, when

from tests.support import assert_rows_equal
from tripdock.models import queries
from tripdock.models.anomalies import score_anomalies
from tripdock.models.demand import cluster_zones, forecast_demand
from tripdock.models.queries import FORECAST_START, TRAINING_CUTOFF
from tripdock.models.trips import (
    impute_payment_types,
    predict_durations,
    predict_tipping,
)
from tripdock.schema import DROPOFF, PICKUP, POSITION_COLUMNS
from tripdock.tables import read_table

CUTOFF = pd.Timestamp(TRAINING_CUTOFF)


def distinct_trips(data_dir: str) -> pd.DataFrame:
    trips = pd.read_parquet(f"{data_dir}/trip_history.parquet").drop_duplicates(
        list(POSITION_COLUMNS)
    )
    return trips.set_index(list(POSITION_COLUMNS)).sort_index()


def to_pandas_by_position(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(POSITION_COLUMNS)).sort_index()


def test_duration_model_beats_median_baseline(spark, data_dir):
    trips = distinct_trips(data_dir)
    trips["seconds"] = np.floor((trips[DROPOFF] - trips[PICKUP]).dt.total_seconds())
    trips = trips.query("0 < trip_distance <= 100 and 60 <= seconds <= 10800")
    train_df = trips[trips[PICKUP] < CUTOFF]
    holdout_df = trips[trips[PICKUP] >= CUTOFF]
    result = to_pandas_by_position(queries.trip_duration_model(spark, data_dir))
    assert result.index.equals(holdout_df.index)
    assert (result.actual_seconds == holdout_df.seconds).all()
    assert result.predicted_seconds.between(60, 10_800).all()
    if len(train_df) >= 1000:
        baseline_mae = (holdout_df.seconds - train_df.seconds.median()).abs().mean()
        assert (
            result.predicted_seconds - holdout_df.seconds
        ).abs().mean() <= 0.55 * baseline_mae


def test_tip_model_meets_auc_threshold(spark, data_dir):
    trips = distinct_trips(data_dir).dropna(subset=[PICKUP, "tip_amount"])
    trips = trips.query("payment_type == 1 and fare_amount > 0")
    holdout_df = trips[trips[PICKUP] >= CUTOFF]
    result = to_pandas_by_position(queries.tip_likelihood_model(spark, data_dir))
    assert result.index.equals(holdout_df.index)
    assert (result.tipped == (holdout_df.tip_amount > 0)).all()
    assert result.probability.between(0, 1).all()
    if len(trips) - len(holdout_df) >= 5000:
        margins = np.subtract.outer(
            result.probability[result.tipped].values,
            result.probability[~result.tipped].values,
        )
        assert (np.sign(margins).mean() + 1) / 2 >= 0.65


def test_payment_type_imputation_beats_majority_class_baseline(spark, data_dir):
    trips = distinct_trips(data_dir)
    is_training = trips.payment_type.notna() & (
        trips.index.get_level_values("row_index") % 5 != 0
    )
    train_df = trips[is_training]
    result = to_pandas_by_position(queries.impute_payment_type(spark, data_dir))
    assert result.index.equals(trips[~is_training].index)
    assert result.payment_type.equals(trips[~is_training].payment_type)
    assert result.predicted_type.isin(train_df.payment_type).all()
    if len(train_df) >= 1000:
        labeled_df = result.dropna()
        baseline_errors = (
            labeled_df.payment_type != train_df.payment_type.mode()[0]
        ).sum()
        assert (
            labeled_df.payment_type != labeled_df.predicted_type
        ).sum() <= 0.7 * baseline_errors


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir):
    trips = read_table(spark, sample_dir, "trip_history")
    is_holdout = col(PICKUP) >= lit(TRAINING_CUTOFF)
    zeroed_tips_df = trips.withColumn(
        "tip_amount", col("tip_amount") * when(is_holdout, 0).otherwise(1)
    )
    original_df, altered_df = (
        to_pandas_by_position(predict_tipping(df, TRAINING_CUTOFF))
        for df in (trips, zeroed_tips_df)
    )
    assert np.allclose(original_df.probability, altered_df.probability, atol=1e-6)


def test_models_handle_empty_or_single_class_training_data(spark, odd_dir):
    trips = read_table(spark, odd_dir, "trip_history")
    holdout_df = trips.where(col(PICKUP) >= lit(TRAINING_CUTOFF))
    assert (
        to_pandas_by_position(predict_durations(holdout_df, TRAINING_CUTOFF))
        .predicted_seconds.gt(0)
        .all()
    )
    assert (
        to_pandas_by_position(predict_tipping(holdout_df, TRAINING_CUTOFF))
        .probability.between(0, 1)
        .all()
    )
    assert (
        to_pandas_by_position(
            predict_tipping(trips.where("tip_amount > 0"), TRAINING_CUTOFF)
        )
        .probability.eq(1)
        .all()
    )
    assert (
        to_pandas_by_position(impute_payment_types(trips, lit(True)))
        .predicted_type.isna()
        .all()
    )
    cash_trips = trips.where("payment_type = 2 OR payment_type IS NULL")
    assert (
        to_pandas_by_position(impute_payment_types(cash_trips, lit(False)))
        .predicted_type.eq(2)
        .all()
    )


def test_scoring_works_in_session_with_observed_metrics(spark, odd_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert (
        to_pandas_by_position(queries.tip_likelihood_model(session, odd_dir))
        .probability.between(0, 1)
        .all()
    )


def test_cluster_inertia_does_not_exceed_peak_period_baseline(spark, data_dir):
    trips = pd.read_parquet(f"{data_dir}/trip_history.parquet").dropna(
        subset=[PICKUP, "pulocationid"]
    )
    hourly_counts = pd.crosstab(trips.pulocationid, trips[PICKUP].dt.hour).reindex(
        columns=range(24), fill_value=0
    )
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            profiles - profiles.groupby(labels).transform("mean"), axis=1
        )

    result = (
        queries.zone_demand_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("pulocationid")
    )
    assert list(result.pulocationid) == list(hourly_counts.index)
    assert list(result.trips) == list(hourly_counts.sum(axis=1))
    assert list(result.cluster_id.unique()) == [0, 1, 2, 3]
    assert np.allclose(
        result.distance,
        compute_centroid_distances(result.cluster_id.values),
        atol=1e-12,
    )
    peak_periods = hourly_counts.values.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert (result.distance**2).sum() <= (
        compute_centroid_distances(peak_periods) ** 2
    ).sum() + 1e-12


@pytest.mark.parametrize(
    ("hours", "cluster_ids"), [([1, 1, 1], [0, 0, 0]), ([2, 1, 2, 3], [0, 1, 0, 2])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, cluster_ids):
    rows = [(zone, f"2020-01-01 0{hour}:00:00") for zone, hour in enumerate(hours)] * 20
    trips = spark.createDataFrame(rows, ["pulocationid", PICKUP]).withColumn(
        PICKUP, to_timestamp_ntz(PICKUP)
    )
    assert_rows_equal(
        cluster_zones(trips),
        [(zone, 20, cluster_id, 0.0) for zone, cluster_id in enumerate(cluster_ids)],
    )


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, data_dir):
    trips = distinct_trips(data_dir).dropna(subset=[PICKUP, "pulocationid"])
    daily_counts = (
        trips.groupby([trips.pulocationid, trips[PICKUP].dt.date]).size().to_dict()
    )
    zones = {zone for zone, day in daily_counts if day < FORECAST_START}
    forecast_rows = queries.zone_demand_forecast(spark, data_dir).collect()
    assert sorted(row[:2] for row in forecast_rows) == sorted(
        (zone, FORECAST_START + timedelta(days)) for zone in zones for days in range(14)
    )
    model_sse = baseline_sse = 0
    for zone, day, actual, predicted in forecast_rows:
        assert actual == daily_counts.get((zone, day), 0)
        assert 0 <= predicted < np.inf
        baseline_day = FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)
        model_sse += (actual - predicted) ** 2
        baseline_sse += (actual - daily_counts.get((zone, baseline_day), 0)) ** 2
    assert len(trips) < 2000 or model_sse <= 0.9 * baseline_sse


def test_forecast_ignores_trips_on_or_after_start_date(spark, sample_dir):
    trips = read_table(spark, sample_dir, "trip_history")
    history_only_forecast = forecast_demand(
        trips.where(col(PICKUP) < lit(FORECAST_START)), FORECAST_START
    ).drop("actual_trips")
    assert_rows_equal(
        forecast_demand(trips, FORECAST_START).drop("actual_trips"),
        history_only_forecast.collect(),
    )


def test_every_distinct_trip_has_finite_anomaly_score(spark, data_dir):
    result = to_pandas_by_position(queries.trip_anomaly_scores(spark, data_dir))
    assert result.index.equals(distinct_trips(data_dir).index)
    assert np.isfinite(result.anomaly_score).all()
    assert result.main_factor.notna().all()


def test_multivariate_outliers_have_high_anomaly_scores(spark, sample_dir):
    trips = read_table(spark, sample_dir, "trip_history")
    # Inject synthetic anomalies: short trips with long-trip fares. Neither value is an outlier on its own.
    overcharged_df = (
        trips.where("trip_distance BETWEEN 0.9 AND 1 AND fare_amount BETWEEN 4 AND 8")
        .dropna()
        .withColumns(
            {
                "file_path": concat(lit("planted/"), "file_path"),
                "fare_amount": col("fare_amount") + 20,
                "total_amount": col("total_amount") + 20,
            }
        )
    )
    result = (
        score_anomalies(trips.union(overcharged_df.where("row_index % 4 = 0")))
        .toArrow()
        .to_pandas()
    )
    injected_df = result[result.file_path.str.startswith("planted/")]
    assert len(injected_df) > 20
    assert injected_df.anomaly_score.min() > result.anomaly_score.quantile(0.9)
    assert (injected_df.main_factor == "fare").mean() > 0.9


def test_imputation_predicts_rarest_of_many_classes_and_logs_non_convergence(
    spark, caplog
):
    trips = spark.range(17 * 60 - 1).selectExpr(
        "'file' AS file_path",
        "id AS row_index",
        "id % 17 AS payment_type",
        "id % 17 AS pulocationid",
        f"timestamp_ntz'2020-07-01' AS {PICKUP}",
        "1L AS vendorid",
        "1D AS trip_distance",
        "0D AS tip_amount",
    )
    predictions = impute_payment_types(
        trips.coalesce(1), col("row_index") < 17, iterations=3
    )
    assert_rows_equal(
        predictions.select("row_index", "predicted_type"),
        [(code, code) for code in range(17)],
    )
    assert "hadn't converged" in caplog.text
