"""Profile the column distributions of stored trips and measure month-over-month drift."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tripdock.functions.periods import with_period
from tripdock.schema import TRIP_COLUMNS, TRIP_TYPES
from tripdock.session import create_local_dataframe
from tripdock.workspace import materialize

ALL_PERIODS = "all"
CODE_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
)
AMOUNT_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")

# One value column per data type, so that columns of different types can be unpivoted into one DataFrame.
_VALUE_COLUMN_BY_TYPE = {
    "bigint": "whole",
    "double": "number",
    "timestamp_ntz": "time",
    "string": "text",
}


def profile_columns(trips: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per trip column, with time and numeric ranges and numeric means.

    All statistics are derived from per-column value counts computed in a single scan.
    """
    value_counts = _value_counts(trips, TRIP_COLUMNS)
    numeric_value = coalesce("number", col("whole").cast("double"))
    count = col("count")
    is_null = numeric_value.isNull() & col("time").isNull() & col("text").isNull()
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_null, count)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        (
            F.sum(numeric_value * count) / F.sum(when(numeric_value.isNotNull(), count))
        ).alias("mean_value"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )
    profile = _column_names(trips).join(column_stats, "column_name", "left")
    return profile.fillna(0, ["row_count", "null_count", "distinct_count"])


def estimate_distinct_counts(trips: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute a ``distinct_estimate`` for each trip column, per ``period`` and overall, in a single scan.

    The overall estimate merges the per-period HyperLogLog sketches. With 14 bits the standard error is 0.8 percent.
    """
    # Adding zero turns -0.0 into 0.0 before it is hashed.
    values = {
        name: col(name) + 0.0 if dtype == "double" else col(name)
        for name, dtype in TRIP_TYPES.items()
    }
    sketches = [
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision_bits).alias(
            name
        )
        for name, value in values.items()
    ]
    per_period = (
        with_period(trips)
        .groupBy("period")
        .agg(*sketches)
        .unpivot("period", None, "column_name", "sketch")
    )
    rollup_sketches = per_period.withColumn(
        "period", explode(array("period", lit(ALL_PERIODS)))
    )
    overall_keys = _column_names(trips).withColumn("period", lit(ALL_PERIODS))
    return (
        rollup_sketches.unionByName(overall_keys, allowMissingColumns=True)
        .groupBy("period", "column_name")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias(
                "distinct_estimate"
            )
        )
    )


def approx_quantiles(
    trips: DataFrame,
    columns: Sequence[str] = AMOUNT_COLUMNS,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Return a quantile ``estimate`` and the exact ``value_count`` per ``period``, column and ``percentile``.

    Each estimate is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = [percent / 100 for percent in percentiles]
    summaries = [
        struct(
            F.count(name).alias("value_count"),
            percentile_approx(name, probabilities, accuracy).alias("estimates"),
        ).alias(name)
        for name in columns
    ]
    per_column = (
        with_period(trips)
        .groupBy("period")
        .agg(*summaries)
        .unpivot("period", None, "column_name", "summary")
    )
    estimates = per_column.select(
        "*", posexplode("summary.estimates").alias("place", "estimate")
    )
    percentile = lit(list(percentiles))[col("place")].cast("bigint")
    return estimates.select(
        "period",
        "column_name",
        percentile.alias("percentile"),
        "summary.value_count",
        "estimate",
    )


def compute_value_drift(
    trips: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Measure each categorical column's drift between a ``period`` and the ``previous_period`` present in the data.

    ``distance`` is the total variation distance between the two distributions, from 0 to 1. ``new_values`` and
    ``lost_values`` count the values found in only one of the periods. Null is treated as its own category.
    """
    counts = materialize(_value_counts(with_period(trips), columns, "period"))
    # Safe to collect: at most one row per calendar month.
    period_sizes = dict(
        counts.filter(col("column_name") == columns[0])
        .groupBy("period")
        .sum("count")
        .collect()
    )
    period_pairs = create_local_dataframe(
        trips.sparkSession,
        [
            (period, later, earlier, period == later, period_sizes[period])
            for earlier, later in pairwise(sorted(period_sizes))
            for period in (earlier, later)
        ],
        "period string, later string, previous_period string, is_later boolean, period_rows bigint",
    )
    proportion = col("count") / col("period_rows")
    distributions = (
        counts.join(broadcast(period_pairs), "period")
        .groupBy(
            col("later").alias("period"),
            "column_name",
            "previous_period",
            *_VALUE_COLUMN_BY_TYPE.values(),
        )
        .agg(
            F.sum(when(col("is_later"), proportion).otherwise(0)).alias("now"),
            F.sum(when(~col("is_later"), proportion).otherwise(0)).alias("before"),
        )
    )
    return distributions.groupBy("period", "column_name", "previous_period").agg(
        least(F.sum(F.abs(col("now") - col("before"))) / 2, lit(1.0)).alias("distance"),
        count_if(col("before") == 0).alias("new_values"),
        count_if(col("now") == 0).alias("lost_values"),
    )


def _value_counts(
    trips: DataFrame, columns: Sequence[str], *group_by: str
) -> DataFrame:
    """Return the ``count`` per group, ``column_name`` and value, unpivoted according to ``_VALUE_COLUMN_BY_TYPE``."""
    struct_exprs = []
    for ordinal, name in enumerate(columns):
        value_exprs = (
            f"cast({name if dtype == TRIP_TYPES[name] else 'NULL'} AS {dtype}) AS {_VALUE_COLUMN_BY_TYPE[dtype]}"
            for dtype in _VALUE_COLUMN_BY_TYPE
        )
        struct_exprs.append(f"struct({ordinal} AS ordinal, {', '.join(value_exprs)})")
    grouped = trips.selectExpr(
        *group_by, f"inline(array({', '.join(struct_exprs)}))"
    ).groupBy(*group_by, "ordinal", *_VALUE_COLUMN_BY_TYPE.values())
    return grouped.count().withColumn("column_name", lit(list(columns))[col("ordinal")])


def _column_names(trips: DataFrame) -> DataFrame:
    """Return one row per trip column, so that an empty table still gets a full profile."""
    return create_local_dataframe(
        trips.sparkSession, [(name,) for name in TRIP_COLUMNS], "column_name string"
    )
