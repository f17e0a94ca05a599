"""Deterministic trip sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat_ws, sha2, struct, substring

from tripdock.operators.joins import Lookup
from tripdock.operators.replays import deduplicate_by_position
from tripdock.operators.windows import BandedWindow
from tripdock.schema import POSITION_COLUMNS, TRIP_COLUMNS
from tripdock.workspace import materialize

# Digest prefix lengths in hex digits: buckets select the candidates, and bands partition their ranking.
_BUCKET_DIGITS = 2
_BAND_DIGITS = 5


def stratified_sample(
    trips: DataFrame, stratify_by: str = "pulocationid", downsample_factor: int = 100
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` rows from each stratum of n distinct rows.

    The rows with the smallest SHA-256 of ``path:index`` are selected. ``weight`` is the number of rows each sampled
    row represents. A histogram of digest prefixes gives each stratum's cutoff, so the number of rows ranked stays
    close to the sample size.
    """
    digest = sha2(concat_ws(":", *POSITION_COLUMNS), 256)
    hashed = trips.withColumns(
        {"stratum": struct(stratify_by), "digest": digest}
    ).withColumn("bucket", substring("digest", 1, _BUCKET_DIGITS))
    bucket_window = Window.partitionBy("stratum").orderBy("bucket")
    stratum_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sample_size = ceil(col("size") / downsample_factor)
    candidate_buckets = (
        deduplicate_by_position(hashed, "stratum", "bucket")
        .groupBy("stratum", "bucket")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(stratum_window),
                "through": F.sum("count").over(bucket_window),
            }
        )
        .filter(col("through") - col("count") < sample_size)
        .select("stratum", "bucket", "size")
    )
    candidates = Lookup.computed(candidate_buckets, ["stratum", "bucket"]).join(hashed)
    digest_window = BandedWindow(
        [stratify_by], ["digest"], substring("digest", 1, _BAND_DIGITS)
    )
    ranked = digest_window.with_index(
        materialize(
            deduplicate_by_position(candidates, *TRIP_COLUMNS, "digest", "size")
        ),
        "rank",
    )
    return ranked.filter(col("rank") < sample_size).select(
        *POSITION_COLUMNS, *TRIP_COLUMNS, (col("size") / sample_size).alias("weight")
    )
