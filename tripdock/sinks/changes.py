"""Idempotent keyed writes, so that batches can be replayed safely."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tripdock.operators.partitions import clustered
from tripdock.sinks.database import Database


def rejects_table_name(table: str) -> str:
    """Return the name of the table that lists the input rejected while loading ``table``."""
    return f"{table}_refused"


def overwrite_rejects(
    database: Database, table: str, rejects_df: DataFrame | None
) -> None:
    """Overwrite the :func:`rejects_table_name` table with the latest run's rejects, or drop it if given None."""
    if rejects_df is None:
        database.drop(rejects_table_name(table))
    else:
        database.replace(rejects_table_name(table), rejects_df)


def append_missing(
    database: Database, table: str, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Append rows whose keys are not in the table yet, leaving existing rows unchanged."""
    if database.exists(table):
        df = _anti_join_on_keys(df, database.read(table), key_columns)
    database.append(table, df)


def upsert(
    database: Database,
    table: str,
    df: DataFrame,
    key_columns: Sequence[str],
    partition_by: str,
) -> None:
    """Insert or replace rows by key, using null-safe equality.

    Only the affected partitions are read and rewritten. ``partition_by`` must be determined by the key columns and have
    low enough cardinality to collect. ``df`` is evaluated several times, so materialize it first.
    """
    if database.exists(table):
        affected_partitions = [
            row[0] for row in df.select(partition_by).distinct().collect()
        ]
        existing_df = database.read(table).filter(
            col(partition_by).isin(affected_partitions)
        )
        df = _anti_join_on_keys(existing_df, df, key_columns).unionByName(df)
    database.replace_partitions(table, clustered(df, partition_by), partition_by)


def _anti_join_on_keys(
    left_df: DataFrame, right_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    right_keys_df = right_df.select(struct(*key_columns).alias("_key")).distinct()
    return (
        left_df.withColumn("_key", struct(*key_columns))
        .join(right_keys_df, "_key", "left_anti")
        .drop("_key")
    )
