"""Streaming deduplication with no limit on how late duplicates can arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, first
from pyspark.sql.streaming import StreamingQuery

from tripdock.schema import POSITION_COLUMNS, TRIP_COLUMNS
from tripdock.sinks.database import Database
from tripdock.streaming.runner import BATCH_ID_COLUMN, StreamRun, with_batch_id


def distinct_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears. Nulls compare equal, as do 0.0 and -0.0.

    Requires ``update`` output mode. Unlike ``dropDuplicates``, an aggregation combines duplicates map-side
    before the shuffle, so a hot key can't overload the task that holds its state.
    """
    # Grouping normalizes -0.0 to 0.0, so the original values of double columns are preserved separately.
    double_keys = [
        key
        for key, data_type in stream_df.dtypes
        if key in keys and data_type == "double"
    ]
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    grouped = timestamped_df.groupBy(
        *(col(key).alias(f"_{key}" if key in double_keys else key) for key in keys)
    )
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        grouped.agg(is_new, *(first(key).alias(key) for key in double_keys))
        .filter("_is_new")
        .select(*keys)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate by ``file_path`` and ``row_index``, keeping the first row, then drop both columns."""
    return stream_df.dropDuplicates(list(POSITION_COLUMNS)).drop(*POSITION_COLUMNS)


def store_distinct_trips(
    trips: DataFrame, database: Database, table: str, run: StreamRun
) -> StreamingQuery:
    """Append trips to ``table``, deduplicated on the 18 trip columns regardless of source file or position.

    The table is partitioned by ``batch_id``, so a replayed batch overwrites its own partition.
    """
    new_trips_df = distinct_keys(trips, TRIP_COLUMNS)
    if run.is_new(database.spark):
        database.create_empty(
            table, with_batch_id(new_trips_df, 0).schema, BATCH_ID_COLUMN
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        database.replace_partitions(
            table, with_batch_id(batch_df, batch_id), BATCH_ID_COLUMN
        )

    return run.for_each_batch(new_trips_df, write_batch, "update")
