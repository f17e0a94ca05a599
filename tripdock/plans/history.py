"""Backfill, merge and deduplication jobs for the table that holds all months.

A *history table* has a fixed schema, independent of file headers: ``file_path``, ``row_index`` and the 18 declared
columns in lowercase. It is partitioned by period and path hash, so a job reads and rewrites only the buckets of the
files it changes. Each job writes in one atomic commit, so a failure leaves the table unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, first, lit, struct, when

from tripdock.functions.names import quoted_col
from tripdock.operators.joins import Lookup
from tripdock.operators.partitions import clustered
from tripdock.operators.replays import DuplicateIndex
from tripdock.plans.load import LoadReport
from tripdock.schema import POSITION_COLUMNS, TRIP_COLUMNS, TRIP_TYPES
from tripdock.sinks.database import Buckets, Database
from tripdock.sources.monthly import FILE_PERIOD, Deliveries
from tripdock.workspace import materialize, stage_as_parquet

HISTORY_TABLE = "trip_history"

# Partitioning for new history tables. Existing tables keep the buckets they were created with.
FILE_BUCKETS = Buckets.hashed("file_path", 256, within=FILE_PERIOD)


@dataclass(frozen=True)
class BackfillResult:
    """Result of :func:`backfill`.

    Attributes:
        report: Validation results for all files.
        loaded: ``file_path`` and ``origin`` (``replaced`` or ``added``) of each loaded file.
    """

    report: LoadReport
    loaded: DataFrame

    def with_origin(self, trips: DataFrame) -> DataFrame:
        """Add each file's ``origin`` to its rows, using ``kept`` for files that the backfill didn't load."""
        labelled = (
            Lookup(self.loaded, ["file_path"])
            .join(trips, "left")
            .fillna({"origin": "kept"})
        )
        return labelled.select(*POSITION_COLUMNS, *TRIP_COLUMNS, "origin")


def backfill(
    database: Database,
    source: Deliveries,
    table: str = HISTORY_TABLE,
    periods: list[str] | None = None,
) -> BackfillResult:
    """Load the valid files for ``periods`` (all by default), replacing existing rows with the same file path.

    All other rows are preserved, including those whose new file is invalid. The job is idempotent.
    """
    with source.scan(database.spark, periods) as scan:
        valid_files = scan.sound.select("file_path")
        existing_files = (
            _find_loaded_files(database, table, valid_files)
            if database.exists(table)
            else valid_files.limit(0)
        )
        loaded_files = valid_files.join(
            existing_files.withColumn("origin", lit("replaced")), "file_path", "left"
        )
        loaded_files = materialize(loaded_files.fillna({"origin": "added"}))
        database.replace_groups(table, scan.trips(), FILE_BUCKETS, valid_files)
        return BackfillResult(LoadReport.of(scan), loaded_files)


def merge_republished_files(
    database: Database, source: Deliveries, table: str = HISTORY_TABLE
) -> DataFrame:
    """Merge valid new versions of previously loaded files and return the change log from :func:`compute_row_changes`.

    Other files aren't opened. The log is staged before the table is modified, and a failed merge changes nothing, so
    every change appears in the log of exactly one successful run.
    """
    with source.files(database.spark) as listing:
        republished = listing.only(_find_loaded_files(database, table, listing.files))
        with source.read(republished) as scan:
            target_df = database.read_groups(table, FILE_BUCKETS, scan.sound)
            changes = stage_as_parquet(
                compute_row_changes(
                    DuplicateIndex(target_df).removed_from(target_df, *TRIP_COLUMNS),
                    scan.trips(),
                )
            )
            changed_files = Lookup.computed(
                changes.select("file_path").distinct(), ["file_path"]
            )
            # Applying all of a file's changes is equivalent to replacing its rows with the new records.
            merged = changed_files.join(scan.trips(), "left_semi", salted=False)
            database.replace_groups(table, merged, FILE_BUCKETS, changed_files.rows)
            return changes


def compute_row_changes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes that make ``target_df`` match ``source_df``, joining on position.

    Each change has an ``action``, a ``changed_columns`` count (updates only) and the trip columns, which hold the old
    values for deletes and the new values otherwise. Value comparisons are null-safe.
    """
    trip = struct(*TRIP_COLUMNS)
    old, new = col("old"), col("new")
    joined = target_df.select(*POSITION_COLUMNS, trip.alias("old")).join(
        source_df.select(*POSITION_COLUMNS, trip.alias("new")),
        list(POSITION_COLUMNS),
        "full",
    )
    action = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    num_changed_columns = sum(
        (~old[name].eqNullSafe(new[name])).cast("bigint") for name in TRIP_COLUMNS
    )
    return (
        joined.filter(~old.eqNullSafe(new))
        .withColumns({"action": action, "trip": coalesce(new, old)})
        .withColumn(
            "changed_columns", when(col("action") == "update", num_changed_columns)
        )
        .select(*POSITION_COLUMNS, "action", "changed_columns", "trip.*")
    )


def deduplicate_table(database: Database, table: str = HISTORY_TABLE) -> DataFrame:
    """Deduplicate the table in place by position and return its rows with their original number of ``copies``.

    Duplicates are detected from positions alone. Only candidate rows are shuffled, and only their buckets rewritten.
    """
    duplicate_index = DuplicateIndex(database.read(table))
    affected_files = materialize(duplicate_index.files())
    affected_rows = database.read_groups(table, FILE_BUCKETS, affected_files)
    deduplicated = stage_as_parquet(
        clustered(_count_copies(duplicate_index.suspects(affected_rows)), "file_path")
    )
    unique_rows = duplicate_index.others(affected_rows)
    unique_rows = (
        unique_rows if duplicate_index.are_few else clustered(unique_rows, "file_path")
    )
    database.replace_groups(
        table,
        unique_rows.unionByName(deduplicated.drop("copies")),
        FILE_BUCKETS,
        affected_files,
    )
    unchanged_rows = duplicate_index.others(database.read(table)).withColumn(
        "copies", lit(1)
    )
    return deduplicated.unionByName(unchanged_rows).select(
        *POSITION_COLUMNS, *TRIP_COLUMNS, "copies"
    )


def _count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count ``copies``. Doubles aren't grouping keys, since grouping normalizes -0.0 to 0.0."""
    double_cols = [
        name for name, data_type in TRIP_TYPES.items() if data_type == "double"
    ]
    grouped = df.groupBy(
        *(quoted_col(name) for name in df.columns if name not in double_cols)
    )
    return grouped.agg(
        *(first(name).alias(name) for name in double_cols), count("*").alias("copies")
    )


def _find_loaded_files(database: Database, table: str, files: DataFrame) -> DataFrame:
    """Return each ``file_path`` in ``files`` that already exists in the table."""
    return (
        database.read_groups(table, FILE_BUCKETS, files).select("file_path").distinct()
    )
