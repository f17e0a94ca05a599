"""Exact percentiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

from tripdock.operators.windows import BandedWindow

# Bands are log-scaled: each spans about 6% of the value's magnitude.
_BANDS_PER_LOG_UNIT = 16


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's non-null ``count`` and one column per named integer percentile in ``percentiles``.

    Uses the nearest-rank method: percentile p is the value at rank ``ceil(p * count / 100)``, without interpolation.
    Rows are aggregated into a histogram of distinct values, and cumulative counts are computed in log-scaled bands.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(count("*").alias("_weight"))
    )
    # Using log1p keeps the bands monotonic across zero.
    band = floor(
        signum(value_col)
        * log1p(F.abs(col(value_col).cast("double")))
        * _BANDS_PER_LOG_UNIT
    )
    ranked = BandedWindow(group_by, [value_col], band).with_running_sum(
        histogram, "_rank", col("_weight"), total="count"
    )
    percentile_exprs = [
        F.min(when(col("_rank") * 100 >= col("count") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy(*group_by).agg(
        F.max("count").alias("count"), *percentile_exprs
    )
