"""Compaction of the small files that chunked appends create in a partitioned catalog table of trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    input_file_name,
    lag,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tripdock.functions.names import is_one_of
from tripdock.functions.times import epoch_micros
from tripdock.operators.windows import BandedWindow
from tripdock.schema import PICKUP, POSITION_COLUMNS
from tripdock.session import settings
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.workspace import materialize

MAX_ROWS_PER_FILE = 1_000_000

# Rows are ranked in bands of 2**32 microseconds (just over an hour). Null pickup times are salted across 64 bands.
_BAND_BITS = 32
_NULL_PICKUP_BANDS = 64


def compact(
    database: CatalogDatabase,
    table: str,
    partition_by: str = "period",
    limit: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Compact partitions into files of up to ``limit`` rows with non-overlapping pickup time ranges.

    A partition is rewritten if it has at least twice as many files as needed, a file over the limit, or overlapping
    ranges. Other partitions are skipped, so a second run is a no-op. All files are replaced in a single commit.

    Returns:
        One row per partition with ``files_before`` and ``files_after`` counts and a ``compacted`` flag.
    """
    stats_before = materialize(
        _get_compaction_stats(database.read(table), partition_by, limit)
    )
    if partitions_to_compact := [
        row[partition_by] for row in stats_before.filter("is_untidy").collect()
    ]:
        df = database.read(table).filter(is_one_of(partition_by, partitions_to_compact))
        with settings(
            database.spark, {"spark.sql.files.maxRecordsPerFile": str(limit)}
        ):
            database.replace_partitions(
                table, _repartition_by_pickup(df, partition_by, limit), partition_by
            )
    stats_after = _get_compaction_stats(
        database.read(table), partition_by, limit
    ).selectExpr(partition_by, "files AS files_after")
    joined = stats_before.join(stats_after, partition_by)
    return materialize(
        joined.selectExpr(
            partition_by,
            "files AS files_before",
            "files_after",
            "is_untidy AS compacted",
        )
    )


def with_data_file(df: DataFrame) -> DataFrame:
    """Add a ``data_file`` column with the path of the file each row is read from."""
    return df.withColumn("data_file", input_file_name())


def _get_compaction_stats(df: DataFrame, partition_by: str, limit: int) -> DataFrame:
    """Count ``files`` per partition and flag those needing compaction as ``is_untidy``. Reads only pickup times."""
    by_file = with_data_file(df).groupBy(partition_by, "data_file")
    file_stats = by_file.agg(
        count("*").alias("row_count"),
        F.min(PICKUP).alias("earliest"),
        F.max(PICKUP).alias("latest"),
    )
    overlaps = lag("latest").over(
        Window.partitionBy(partition_by).orderBy("earliest", "latest")
    ) > col("earliest")
    needs_compaction = f"count(*) >= 2 * ceil(sum(row_count) / {limit}) OR max(row_count) > {limit} OR count_if(overlaps) > 0"
    by_partition = file_stats.withColumn("overlaps", overlaps).groupBy(partition_by)
    return by_partition.agg(
        count("*").alias("files"), expr(needs_compaction).alias("is_untidy")
    )


def _repartition_by_pickup(df: DataFrame, partition_by: str, limit: int) -> DataFrame:
    """Split each partition into chunks of ``limit`` rows sorted by pickup time, so output files align with chunks."""
    time_band = shiftright(epoch_micros(col(PICKUP)), _BAND_BITS)
    salt = when(
        col(PICKUP).isNull(), pmod(xxhash64(*POSITION_COLUMNS), lit(_NULL_PICKUP_BANDS))
    )
    pickup_window = BandedWindow(
        [partition_by], [PICKUP, "_salt", *POSITION_COLUMNS], struct(time_band, "_salt")
    )
    ranked = pickup_window.with_index(df.withColumn("_salt", salt), "_index")
    repartitioned = ranked.repartition(partition_by, expr(f"_index DIV {limit}"))
    return repartitioned.sortWithinPartitions(partition_by, "_index").select(
        *df.columns
    )
