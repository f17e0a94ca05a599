"""Helpers for reading file streams and running checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripdock.session import settings
from tripdock.storage import Folder, escape_glob

# The column that records which micro-batch wrote a row.
BATCH_ID_COLUMN = "batch_id"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Late data is always accepted, so state can't be evicted. RocksDB keeps it on disk and checkpoints it incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Row counts are only used in progress reports, and tracking them costs an extra lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state store preallocates megabytes of local disk on startup, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Keys repeat long paths, and every state file is stored both on an executor and in the checkpoint.
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
}


def read_parquet_stream(
    spark: SparkSession, location: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive under a folder. See :data:`tripdock.tables.SCHEMAS` for common schemas."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(escape_glob(location))


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch ID as a column."""
    return df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state configuration for a streaming job.

    Attributes:
        checkpoint: Checkpoint location on shared storage. A new one starts from scratch; an existing one resumes.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the job processes all available data and stops.
        state_partitions: Number of state partitions, fixed when a checkpoint is first used. Defaults to
            ``spark.sql.shuffle.partitions`` if set, otherwise the number of cores.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def is_new(self, spark: SparkSession) -> bool:
        """Return whether no batch has started yet. If so, jobs reset their tables up front, even if no rows arrive."""
        folder = Folder(spark, self.checkpoint)
        return not (
            folder.has("offsets")
            and any(name.isdigit() for name, _ in folder.entries("offsets"))
        )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from a configured writer."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        num_partitions = self.state_partitions or spark.conf.get(
            _SHUFFLE_PARTITIONS_SETTING, None
        )
        num_partitions = num_partitions or spark.sparkContext.defaultParallelism
        # Changelog checkpointing speeds up commits, but every restart replays the log entry by entry. An availableNow
        # job snapshots RocksDB's new files instead, which the next run only has to open.
        changelog_enabled = "true" if self.interval else "false"
        # A query copies the session config when it starts, so the overrides can be reverted afterwards.
        with settings(
            spark,
            {
                **_STATE_SETTINGS,
                _CHANGELOG_SETTING: changelog_enabled,
                _SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
            },
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its zero-based ID.

        The last batch may be replayed after a restart, so ``handler`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution, but the handler's joins and writes rely on it.
            with settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                try:
                    handler(batch_df.persist(), batch_id)
                finally:
                    batch_df.unpersist()

        return self.start(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )
