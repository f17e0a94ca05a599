"""Incremental ingestion of monthly files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tripdock.sinks.changes import append_missing, rejects_table_name
from tripdock.sinks.database import Buckets, Database
from tripdock.sinks.growing import EvolvingTable
from tripdock.sources.listing import FILE_LISTING_SCHEMA, Listing
from tripdock.sources.monthly import FILE_PERIOD, Deliveries, build_monthly_listing
from tripdock.storage import Folder, escape_glob
from tripdock.streaming.runner import StreamRun, read_parquet_stream
from tripdock.workspace import create_scratch_folder

# Each batch adds a generation to every bucket it writes to, so streaming uses fewer buckets than a backfill.
_BUCKETS = Buckets.hashed("file_path", 16, within=FILE_PERIOD)

_REJECTS_SCHEMA = "file_path string, records bigint, bad_records bigint, verdict string"


def load_arriving_files(
    database: Database,
    source: Deliveries,
    table: str,
    run: StreamRun,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Stream incoming monthly files into a history table, preserving their undeclared columns.

    A new run starts with an empty table, even if no files arrive. Each batch evolves the schema using
    :class:`~tripdock.sinks.growing.EvolvingTable`, appends the records of its valid files in one commit, and lists
    its rejected files in ``<table>_refused``. Replaying a batch is idempotent.

    The stream reads manifests of new files, which executors write to the checkpoint folder. Spark's built-in file
    source would list every folder on a single machine, and can't match file names that contain a colon.
    """
    spark = database.spark
    source_folder, checkpoint_folder = Folder(spark, source.base), Folder(
        spark, run.checkpoint
    )
    target = EvolvingTable(database, table, source.schema, _BUCKETS)
    may_be_replay = not run.is_new(spark)
    if not may_be_replay:
        target.create()
        database.create_empty(rejects_table_name(table), _REJECTS_SCHEMA)

    def load_files(listing: Listing) -> None:
        with source.read(listing) as scan:
            records_df = _BUCKETS.clustered(target.make_room_for(scan))
            if (
                may_be_replay
                and not database.read_groups(table, _BUCKETS, scan.sound).isEmpty()
            ):
                database.replace_groups(table, records_df, _BUCKETS, scan.sound)
            else:
                database.append(table, records_df)
            if scan.refused_count:
                append_missing(
                    database, rejects_table_name(table), scan.refused, ["file_path"]
                )

    def load_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal may_be_replay
        with create_scratch_folder(spark, "batch") as scratch_folder:
            listing = build_monthly_listing(source_folder, batch_df, scratch_folder)
            if listing.totals["periods"]:
                load_files(listing)
        may_be_replay = False
        if run.interval:
            _write_manifests(
                spark,
                source.find(spark, source_folder),
                checkpoint_folder,
                files_per_batch,
            )

    manifest_dir = _write_manifests(
        spark, source.find(spark, source_folder), checkpoint_folder, files_per_batch
    )
    return run.for_each_batch(
        read_parquet_stream(
            spark, manifest_dir, FILE_LISTING_SCHEMA, files_per_batch=1
        ),
        load_batch,
    )


def _write_manifests(
    spark: SparkSession,
    files_df: DataFrame,
    checkpoint_folder: Folder,
    files_per_batch: int,
) -> str:
    """Write manifests for files not yet listed in one, ordered by period, and return the manifest folder's location.

    If there are no new files, an empty manifest is written, which triggers a running stream to poll again.
    """
    checkpoint_folder.make_folder("manifests")
    manifest_dir = checkpoint_folder.locate("manifests")
    new_files_df = files_df.join(
        spark.read.schema(FILE_LISTING_SCHEMA).parquet(escape_glob(manifest_dir)),
        "file_path",
        "left_anti",
    )
    writer = new_files_df.orderBy(expr(FILE_PERIOD), "file_path").write.option(
        "maxRecordsPerFile", files_per_batch
    )
    writer.parquet(manifest_dir, mode="append")
    return manifest_dir
