"""JDBC sink for relational databases with transactional DDL, such as PostgreSQL."""

import logging
import uuid
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from itertools import accumulate, pairwise
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from tripdock.functions.names import backquoted
from tripdock.schema import DEFAULT_CHUNK_SIZE
from tripdock.session import create_local_dataframe
from tripdock.sinks.database import (
    Buckets,
    Database,
    Partitioning,
    validate_identifier,
    generate_staging_name,
)
from tripdock.workspace import create_scratch_folder, stage_as_parquet

log = logging.getLogger(__name__)

# PostgreSQL's limit on columns per table.
MAX_COLUMNS = 1600

# Spark-to-SQL type mapping for added columns. Strings are handled separately.
_COLUMN_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}

_STAGING_ATTEMPTS = 3
_HISTOGRAM_BINS = 50_000

# Parallel reads are partitioned on the first of these columns present in the table.
_SPLIT_COLUMNS = ("index", "row_index")


@dataclass(frozen=True)
class JdbcSettings:
    """JDBC connection settings. There are no default credentials, and credentials are never embedded in the URL.

    Attributes:
        url: JDBC URL.
        user: Database user.
        password: Database password.
        connections: Maximum number of concurrent connections per read or write.
        chunk_size: Number of rows each connection sends per batch.
        options: Additional options for Spark's JDBC source, also passed as connection properties.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    chunk_size: int = DEFAULT_CHUNK_SIZE
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def postgresql(
        cls, host: str, port: int, database: str, user: str | None, password: str | None
    ) -> "JdbcSettings":
        """Build PostgreSQL settings that send batches as multi-row inserts. The driver JAR must be on the classpath."""
        options = {"driver": "org.postgresql.Driver", "reWriteBatchedInserts": "true"}
        return cls(
            f"jdbc:postgresql://{host}:{port}/{quote(database, safe='')}",
            user,
            password,
            options=options,
        )

    @property
    def properties(self) -> dict[str, str]:
        """Connection properties: the options merged with the credentials."""
        credentials = {"user": self.user, "password": self.password}
        return {
            **self.options,
            **{key: value for key, value in credentials.items() if value is not None},
        }


class JdbcDatabase(Database):
    """Tables in the default schema of a JDBC connection.

    Spark commits JDBC writes per task, and its overwrite mode drops the table first. To make writes atomic, executors
    load a staging table in parallel and a single transaction then publishes it, so readers never see partial results.
    """

    def __init__(self, spark: SparkSession, settings: JdbcSettings):
        super().__init__(spark)
        self.settings = settings
        self._is_derby = settings.url.startswith("jdbc:derby:")

    def in_chunks_of(self, chunk_size: int) -> Database:
        super().in_chunks_of(chunk_size)
        return JdbcDatabase(self.spark, replace(self.settings, chunk_size=chunk_size))

    def exists(self, table: str) -> bool:
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), validate_identifier(table), None
            )
            # getTables treats the name as a LIKE pattern where "_" is a wildcard, so check for an exact match.
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
            return False

    def schema(self, table: str) -> StructType:
        return self._reader().load(dbtable=_table(table)).schema

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise LookupError(f"Table {table} doesn't exist")
        bigint_columns = {
            field.name for field in self.schema(table) if field.dataType == LongType()
        }
        split_col = next(
            (name for name in _SPLIT_COLUMNS if name in bigint_columns), None
        )
        bounds = self._even_cuts(table, split_col) if split_col else []
        if not bounds:
            return self._reader().load(dbtable=_table(table))
        inner_ranges = [
            f'"{split_col}" >= {low} AND "{split_col}" < {high}'
            for low, high in pairwise(bounds)
        ]
        predicates = [
            f'"{split_col}" < {bounds[0]} OR "{split_col}" IS NULL',
            *inner_ranges,
            f'"{split_col}" >= {bounds[-1]}',
        ]
        return self._reader().jdbc(
            self.settings.url, _table(table), predicates=predicates
        )

    def add_columns(self, table: str, columns: StructType) -> None:
        sql_types = {**_COLUMN_TYPES, "string": "CLOB" if self._is_derby else "TEXT"}
        column_defs = (
            f"{_quote_identifier(field.name)} {sql_types[field.dataType.simpleString()]}"
            for field in columns
        )
        self._transaction(
            *(
                f"ALTER TABLE {_table(table)} ADD COLUMN {column_def}"
                for column_def in column_defs
            )
        )

    def create_index(self, table: str, column: str) -> None:
        self._transaction(
            f'CREATE INDEX "index_{uuid.uuid4().hex}" ON {_table(table)} ({_quote_identifier(column)})'
        )

    def drop(self, table: str) -> None:
        if self.exists(table):
            self._transaction(f"DROP TABLE {_table(table)}")

    def replace(
        self, table: str, df: DataFrame, partition_by: Partitioning = None
    ) -> None:
        target_table = _table(table)
        with self._staged(df) as staging_table:
            drop = [f"DROP TABLE {target_table}"] if self.exists(table) else []
            rename = (
                f"RENAME TABLE {staging_table} TO"
                if self._is_derby
                else f"ALTER TABLE {staging_table} RENAME TO"
            )
            self._transaction(*drop, f"{rename} {target_table}")

    def _insert(self, table: str, df: DataFrame) -> None:
        with self._staged(df) as staging_table:
            self._transaction(
                f"INSERT INTO {_table(table)} SELECT * FROM {staging_table}"
            )

    def _overwrite(
        self, table: str, df: DataFrame, partition_by: str, emptied: Sequence[str]
    ) -> None:
        with create_scratch_folder(self.spark, "jdbc") as folder:
            df = stage_as_parquet(df, folder)
            keys_df = df.select(backquoted(partition_by))
            if emptied:
                keys_df = keys_df.union(
                    create_local_dataframe(
                        self.spark, [(value,) for value in emptied], "value string"
                    )
                )
            self._exchange(table, df, keys_df.distinct())

    def _overwrite_groups(
        self, table: str, df: DataFrame, buckets: Buckets, keys_df: DataFrame
    ) -> None:
        with create_scratch_folder(self.spark, "jdbc") as folder:
            self._exchange(table, stage_as_parquet(df, folder), keys_df)

    def _exchange(self, table: str, df: DataFrame, keys_df: DataFrame) -> None:
        """Delete rows matching the single-column ``keys_df`` and insert the materialized ``df`` in one transaction."""
        (key_field,) = keys_df.schema
        key_expr = _quote_identifier(key_field.name)
        if self._is_derby and key_field.dataType == StringType():
            # Spark maps strings to CLOB in Derby, and CLOBs can't be compared.
            key_expr = f"CAST({key_expr} AS VARCHAR(32672))"
        with self._copied(df) as staging_table, self._copied(keys_df) as keys_table:
            self._transaction(
                f"DELETE FROM {_table(table)} WHERE {key_expr} IN (SELECT {key_expr} FROM {keys_table})",
                f"INSERT INTO {_table(table)} SELECT * FROM {staging_table}",
            )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Materialize ``df`` in shared scratch storage, load it with :meth:`_copied` and yield the staging table."""
        if len(df.columns) > MAX_COLUMNS:
            raise ValueError(
                f"{len(df.columns)} columns are too many for one table; the limit is {MAX_COLUMNS}"
            )
        with create_scratch_folder(self.spark, "jdbc") as folder, self._copied(
            stage_as_parquet(df, folder)
        ) as staging_table:
            yield staging_table

    @contextmanager
    def _copied(self, df: DataFrame) -> Iterator[str]:
        """Write a materialized DataFrame to a new staging table exactly once, and yield the quoted table name.

        If an executor is lost right after committing, the task retry writes duplicate rows. A row count check detects
        this and reloads the staging table.
        """
        staging_table = generate_staging_name()
        expected_count = df.count()
        writer = (
            df.repartition(self.settings.connections)
            .write.format("jdbc")
            .options(**self._options())
        )
        try:
            for _ in range(_STAGING_ATTEMPTS):
                writer.save(
                    mode="overwrite",
                    dbtable=_table(staging_table),
                    batchsize=self.settings.chunk_size,
                )
                actual_count = self._count(staging_table)
                if actual_count == expected_count:
                    yield _table(staging_table)
                    return
                log.warning(
                    "Staging table %s got %d rows instead of %d",
                    staging_table,
                    actual_count,
                    expected_count,
                )
            raise RuntimeError(
                f"Couldn't stage exactly {expected_count} rows in {_STAGING_ATTEMPTS} attempts"
            )
        finally:
            self.drop(staging_table)

    def _even_cuts(self, table: str, column: str) -> list[int]:
        """Return boundaries that split a column into one range per connection, with roughly equal row counts.

        Row indexes restart in every file, so equal-width ranges would be skewed. The boundaries come from a histogram
        computed in the database instead.
        """
        min_max_query = f'SELECT MIN("{column}") AS lowest, MAX("{column}") AS highest FROM {_table(table)}'
        min_value, max_value = self._reader().load(query=min_max_query).first()
        if min_value == max_value:
            return []
        bin_width = (max_value - min_value) // _HISTOGRAM_BINS + 1
        bins_query = f'SELECT "{column}" / {bin_width} AS bar FROM {_table(table)} WHERE "{column}" IS NOT NULL'
        histogram_df = self._reader().load(
            query=f"SELECT bar, COUNT(*) AS height FROM ({bins_query}) AS bars GROUP BY bar"
        )
        bins, counts = zip(*sorted(histogram_df.collect()), strict=True)
        cumulative = list(accumulate(counts, initial=0))
        num_splits = self.settings.connections
        return sorted(
            {
                bins[bisect_right(cumulative, cumulative[-1] * i // num_splits) - 1]
                * bin_width
                for i in range(1, num_splits)
            }
        )

    def _count(self, table: str) -> int:
        return (
            self._reader()
            .load(query=f"SELECT COUNT(*) AS stored_rows FROM {_table(table)}")
            .first()[0]
        )

    def _options(self) -> dict[str, str]:
        return {"url": self.settings.url, **self.settings.properties}

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc")
        reader.options(
            preferTimestampNTZ=True,
            fetchsize=10_000,
            pushDownPredicate=not self._is_derby,
        )
        return reader.options(**self._options())

    def _transaction(self, *statements: str) -> None:
        with self._connection() as connection:
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.execute(sql)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a JDBC connection in the Spark driver's JVM, since Spark's JDBC source can't run arbitrary SQL."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.settings.properties)
        if class_name := self.settings.options.get("driver"):
            # JARs passed with --jars are visible only to Spark's class loader.
            driver_class = (
                java.lang.Thread.currentThread()
                .getContextClassLoader()
                .loadClass(class_name)
            )
            connection = driver_class.newInstance().connect(
                self.settings.url, properties
            )
        else:
            connection = java.sql.DriverManager.getConnection(
                self.settings.url, properties
            )
        with ExitStack() as cleanup:
            cleanup.callback(connection.close)
            connection.setAutoCommit(False)
            cleanup.callback(connection.rollback)
            yield connection


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def _table(name: str) -> str:
    return f'"{validate_identifier(name)}"'
