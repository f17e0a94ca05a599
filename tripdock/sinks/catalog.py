"""Spark catalog sink. Writes scale with the cluster, so use this sink for large loads."""

import json
import logging
import time
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tripdock.functions.names import backquoted, is_one_of, sql_text
from tripdock.operators.joins import Lookup, total_bytes_sql
from tripdock.operators.partitions import clustered
from tripdock.sinks.database import (
    Buckets,
    Database,
    Partitioning,
    validate_identifier,
    generate_staging_name,
)
from tripdock.storage import Folder

log = logging.getLogger(__name__)

# Internal partition columns, hidden by :meth:`CatalogDatabase.read`.
BUCKET = "tripdock_bucket"
GENERATION = "tripdock_generation"

_COMMIT_PROPERTY = "tripdock.commit"
_PARTITIONS_PER_STATEMENT = 500


class _Commit(NamedTuple):
    """Commit metadata that defines a table's partitioning and which rows are visible.

    Rows up to and including ``generation`` are visible, except for older generations of the ``replaced`` partitions.
    """

    key: str
    bucket: str | None
    generation: int = 0
    replaced: Sequence[str] = ()

    @property
    def partition(self) -> str:
        return BUCKET if self.bucket else self.key

    def following(self) -> "_Commit":
        """Return the next commit. Generations are timestamp-based to avoid reusing directories orphaned by a crash."""
        return self._replace(
            generation=max(self.generation + 1, time.time_ns() // 1000), replaced=()
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        bucket_exprs = [f"{self.bucket} AS {BUCKET}"] if self.bucket else []
        return df.selectExpr("*", *bucket_exprs, f"{self.generation}L AS {GENERATION}")

    def counted(self, df: DataFrame) -> DataFrame:
        df = df.filter(f"{GENERATION} <= {self.generation}")
        if self.replaced:
            is_replaced = is_one_of(
                f"string({backquoted(self.partition)})", self.replaced
            )
            df = df.filter(f"{GENERATION} = {self.generation} OR NOT {is_replaced}")
        return df.drop(GENERATION)


class CatalogDatabase(Database):
    """Managed Parquet tables in the catalog database ``name``, which is created at ``location`` if it is missing.

    A table is replaced by writing a staging table and renaming it. The old table is kept as a backup until the swap
    succeeds, and is restored if the application crashed between the two renames.

    Writes to a partitioned table add a new generation alongside the existing data in each affected partition. A single
    table property update then commits the new rows and marks the replaced ones as stale, which makes the write atomic.
    Once the stale rows are cleaned up, plain SQL sees the same rows as :meth:`read`.

    Writes do not shuffle. If a partition's rows are spread across many tasks, pass the DataFrame through
    :func:`~tripdock.operators.partitions.clustered` first.

    When appending to a bucketed table, columns missing from the input are omitted from the files and read as null.
    The cost of an append therefore depends on the input data, not on the width of the table.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        super().__init__(spark)
        self.name = validate_identifier(name)
        location_clause = f"LOCATION {sql_text(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}` {location_clause}")

    def exists(self, table: str) -> bool:
        if self._has(table):
            return True
        if self._has(_backup_table_name(table)):
            self._rename(_backup_table_name(table), table)
            return True
        return False

    def read(self, table: str) -> DataFrame:
        return self._open(table)[0].drop(BUCKET)

    def read_groups(
        self, table: str, buckets: Buckets, keys_df: DataFrame
    ) -> DataFrame:
        table_df, commit = self._open(table)
        if not _is_bucketed(commit, buckets):
            return super().read_groups(table, buckets, keys_df)
        pruned_df, key_lookup = _read_matching_buckets(
            table_df, commit, keys_df.select(buckets.key)
        )
        return key_lookup.join(pruned_df.drop(BUCKET), "left_semi", salted=False)

    def drop(self, table: str) -> None:
        self._drop(_backup_table_name(table))
        self._drop(table)

    def add_columns(self, table: str, columns: StructType) -> None:
        columns_ddl = ", ".join(
            f"{backquoted(field.name)} {field.dataType.simpleString()}"
            for field in columns
        )
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} ADD COLUMNS ({columns_ddl})"
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Partitioning = None
    ) -> None:
        self._take_over(self._stage(df, partition_by), table)

    def rebuild(
        self,
        table: str,
        df: DataFrame,
        schema: StructType,
        partition_by: Partitioning = None,
    ) -> None:
        staging_table = self._stage(
            self._fitted(table, df.limit(0), schema), partition_by
        )
        try:
            self.append(staging_table, df)
        except Exception:
            self._drop(staging_table)
            raise
        self._take_over(staging_table, table)

    def append(
        self, table: str, df: DataFrame, partition_by: Partitioning = None
    ) -> None:
        if not self.exists(table):
            self.replace(table, df, partition_by)
            return
        aligned_df = self._fitted(table, df)
        input_columns = {name.lower() for name in df.columns}
        missing_columns = [
            name for name in aligned_df.columns if name.lower() not in input_columns
        ]
        commit = self._open(table)[1] if missing_columns else None
        if commit and commit.bucket and commit.key not in missing_columns:
            self._publish(
                table,
                self._write_narrow_generation(
                    table, commit, aligned_df.drop(*missing_columns)
                ),
            )
        else:
            self._insert(table, aligned_df)

    def _take_over(self, staging_table: str, table: str) -> None:
        if not self.exists(table):
            self._rename(staging_table, table)
            return
        self._drop(_backup_table_name(table))
        self._rename(table, _backup_table_name(table))
        self._rename(staging_table, table)
        self._drop(_backup_table_name(table))

    def _insert(self, table: str, df: DataFrame) -> None:
        if commit := self._open(table)[1]:
            self._publish(table, self._write_generation(table, commit, df))
        else:
            self._write(table, df)

    def _overwrite(
        self, table: str, df: DataFrame, partition_by: str, emptied: Sequence[str]
    ) -> None:
        table_df, commit = self._open(table)
        if commit and commit.partition == partition_by:
            commit = self._write_generation(table, commit, df)
            written = [
                value
                for value, generation in self._partitions(table)
                if generation == commit.generation
            ]
            self._publish(table, commit._replace(replaced=sorted({*written, *emptied})))
        else:
            # Repartition with a one-time full rewrite so that later calls touch only the affected partitions.
            lookup = Lookup.computed(
                df.select(backquoted(partition_by)).distinct(), [partition_by]
            )
            retained_df = lookup.join(
                table_df.filter(f"NOT {is_one_of(backquoted(partition_by), emptied)}"),
                "left_anti",
            )
            self.replace(
                table,
                clustered(retained_df.unionByName(df), partition_by),
                partition_by,
            )

    def _overwrite_groups(
        self, table: str, df: DataFrame, buckets: Buckets, keys_df: DataFrame
    ) -> None:
        table_df, commit = self._open(table)
        if not _is_bucketed(commit, buckets):
            retained_df = Lookup(keys_df, [buckets.key]).join(
                table_df, "left_anti", salted=False
            )
            self.replace(
                table, clustered(df.unionByName(retained_df), buckets.key), buckets
            )
            return
        pruned_df, key_lookup = _read_matching_buckets(table_df, commit, keys_df)
        # Rewrite only the buckets with rows to delete. For the others, just append a generation.
        stale_df = key_lookup.join(pruned_df, "left_semi", salted=False)
        stale_buckets = [
            row[BUCKET] for row in stale_df.select(BUCKET).distinct().collect()
        ]
        if stale_buckets:
            retained_df = key_lookup.join(
                table_df.filter(is_one_of(BUCKET, stale_buckets)),
                "left_anti",
                salted=False,
            )
            df = df.unionByName(retained_df.drop(BUCKET))
        self._publish(
            table,
            self._write_generation(table, commit, df)._replace(replaced=stale_buckets),
        )

    def _open(self, table: str) -> tuple[DataFrame, _Commit | None]:
        """Return the visible rows, including any bucket column, and the latest commit if the table is partitioned."""
        if not self.exists(table):
            raise LookupError(f"Table {table} doesn't exist")
        # Streaming queries write through their own session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self._qualified(table))
        table_df = self.spark.table(self._qualified(table))
        if GENERATION not in table_df.columns:
            return table_df, None
        property_rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {self._qualified(table)} ('{_COMMIT_PROPERTY}')"
        ).collect()
        commit = _Commit(**json.loads(bytes.fromhex(property_rows[0]["value"])))
        return commit.counted(table_df), commit

    def _stage(self, df: DataFrame, partition_by: Partitioning) -> str:
        staging_table = generate_staging_name()
        if partition_by is None:
            df.write.saveAsTable(self._qualified(staging_table), format="parquet")
            return staging_table
        is_column = isinstance(partition_by, str)
        commit = (
            _Commit(partition_by, None)
            if is_column
            else _Commit(partition_by.key, partition_by.bucket)
        )
        writer = commit.labelled(df).write.partitionBy(commit.partition, GENERATION)
        writer.saveAsTable(self._qualified(staging_table), format="parquet")
        self._record(staging_table, commit)
        return staging_table

    def _write_generation(
        self, table: str, last_commit: _Commit, df: DataFrame
    ) -> _Commit:
        """Write ``df`` as an uncommitted generation and return the commit that would make it visible."""
        self._sweep(table, last_commit)
        commit = last_commit.following()
        self._write(table, commit.labelled(df))
        return commit

    def _write_narrow_generation(
        self, table: str, last_commit: _Commit, df: DataFrame
    ) -> _Commit:
        """Like :meth:`_write_generation`, but for a subset of columns. An insert would write nulls for the rest."""
        self._sweep(table, last_commit)
        commit = last_commit.following()
        folder = Folder(self.spark, self._description(table)["location"])
        commit.labelled(df).write.partitionBy(commit.partition, GENERATION).parquet(
            folder.location, mode="append"
        )
        new_partitions = [
            (_partition_value(name), commit.generation)
            for name, is_file in folder.entries("")
            if not is_file and folder.has(f"{name}/{GENERATION}={commit.generation}")
        ]
        for specs in _partition_specs(commit.partition, new_partitions):
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table)} ADD {' '.join(specs)}"
            )
        return commit

    def _write(self, table: str, df: DataFrame) -> None:
        df.sparkSession.catalog.refreshTable(self._qualified(table))
        df.write.insertInto(self._qualified(table))

    def _publish(self, table: str, commit: _Commit) -> None:
        self._record(table, commit)
        if commit.replaced:
            try:
                self._sweep(table, commit)
            except Exception:
                log.exception(
                    "%s is written, but its retired rows stay on disk until the next write",
                    table,
                )

    def _sweep(self, table: str, commit: _Commit) -> None:
        """Drop stale partitions: replaced generations and uncommitted ones left by failed writes."""
        replaced_values = set(commit.replaced)
        stale_partitions = [
            (value, generation)
            for value, generation in self._partitions(table)
            if generation > commit.generation
            or (generation < commit.generation and value in replaced_values)
        ]
        self._drop_partitions(table, commit.partition, stale_partitions)
        if replaced_values:
            self._record(table, commit._replace(replaced=()))

    def _record(self, table: str, commit: _Commit) -> None:
        # Hex-encode because Spark redacts properties containing words like "url", which may appear in the key name.
        value = sql_text(json.dumps(commit._asdict()).encode().hex())
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} SET TBLPROPERTIES ('{_COMMIT_PROPERTY}' = {value})"
        )

    def _partitions(self, table: str) -> list[tuple[str, int]]:
        """Return the value and generation of each partition."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._qualified(table)}"
        ).collect()
        partition_values = (
            map(_partition_value, row[0].split("/")) for row in partition_rows
        )
        return [(value, int(generation)) for value, generation in partition_values]

    def _drop_partitions(
        self, table: str, column: str, partitions: Iterable[tuple[str, int]]
    ) -> None:
        for specs in _partition_specs(column, partitions):
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table)} DROP IF EXISTS {', '.join(specs)}"
            )

    def _description(self, table: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._qualified(table)} AS JSON"
            ).collect()[0][0]
        )

    def _partition_columns(self, table: str) -> list[str]:
        return self._description(table).get("partition_columns", [])

    def _has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def _drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} RENAME TO {self._qualified(new_name)}"
        )
        if self._partition_columns(new_name):
            # Spark's in-memory catalog moves the directory but doesn't update partition locations. The partitions would
            # read as empty, and dropping this table would delete the files of the next table with the old name.
            self.spark.sql(f"REPAIR TABLE {self._qualified(new_name)} SYNC PARTITIONS")

    def _qualified(self, table: str) -> str:
        return f"`{self.name}`.`{validate_identifier(table)}`"


def _backup_table_name(table: str) -> str:
    return f"{table}__replaced"


def _partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])


def _partition_specs(
    column: str, partitions: Iterable[tuple[str, int]]
) -> Iterator[tuple[str, ...]]:
    """Build SQL partition specs from (value, generation) pairs, batched to the per-statement limit."""
    specs = (
        f"PARTITION ({backquoted(column)} = {sql_text(v)}, {GENERATION} = {g})"
        for v, g in partitions
    )
    return batched(specs, _PARTITIONS_PER_STATEMENT)


def _is_bucketed(commit: _Commit | None, buckets: Buckets) -> bool:
    return (
        commit is not None and commit.bucket is not None and commit.key == buckets.key
    )


def _read_matching_buckets(
    table_df: DataFrame, commit: _Commit, keys_df: DataFrame
) -> tuple[DataFrame, Lookup]:
    """Return ``table_df`` pruned to the buckets of ``keys_df``, and a lookup of those keys with its size in bytes."""
    bytes_by_bucket = dict(
        keys_df.groupBy(expr(commit.bucket))
        .agg(expr(total_bytes_sql(keys_df)))
        .collect()
    )
    return table_df.filter(is_one_of(BUCKET, bytes_by_bucket)), Lookup(
        keys_df, [commit.key], sum(bytes_by_bucket.values())
    )
