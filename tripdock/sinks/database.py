"""Backend-independent interface for reading and writing database tables."""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripdock.functions.names import backquoted, sql_text
from tripdock.operators.joins import Lookup
from tripdock.operators.partitions import clustered

_MAX_NAME_LENGTH = 63


class TableExistsError(Exception):
    """Raised when creating a table that already exists."""


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec for a ``key`` whose values are too numerous or too long to partition by, such as paths or URLs.

    Attributes:
        key: Non-null key column. Rows with the same key form a group that is read and replaced together.
        bucket: SQL expression that maps the key to its partition value: a short, non-null, low-cardinality string.
    """

    key: str
    bucket: str

    @classmethod
    def hashed(cls, key: str, num_buckets: int, within: str = "NULL") -> "Buckets":
        """Hash the key into ``num_buckets`` buckets for each value of the SQL expression ``within``."""
        return cls(
            key,
            f"concat_ws('_', {within}, pmod(xxhash64({backquoted(key)}), {num_buckets}))",
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by bucket to reduce the number of output files."""
        return clustered(
            df.selectExpr("*", f"{self.bucket} AS _bucket"), "_bucket"
        ).drop("_bucket")


# A table's partitioning: a column name, a bucketing spec, or None if unpartitioned.
Partitioning = str | Buckets | None


class Database(ABC):
    """Base class for database backends.

    Every write fully evaluates its input before modifying the table. A failure in the input therefore leaves the table
    unchanged, and the input may read from the table it replaces. Assumes a single writer per table at a time.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table. Call again after a write, since an older DataFrame may reference deleted data."""

    @abstractmethod
    def drop(self, table: str) -> None:
        """Drop the table, if it exists."""

    @abstractmethod
    def replace(
        self, table: str, df: DataFrame, partition_by: Partitioning = None
    ) -> None:
        """Create or replace the table with the data and schema of ``df``."""

    @abstractmethod
    def _insert(self, table: str, df: DataFrame) -> None:
        """Insert rows that already match the table schema."""

    @abstractmethod
    def _overwrite(
        self, table: str, df: DataFrame, partition_by: str, emptied: Sequence[str]
    ) -> None:
        """Implement :meth:`replace_partitions` for an existing table. ``df`` must match its schema."""

    @abstractmethod
    def _overwrite_groups(
        self, table: str, df: DataFrame, buckets: Buckets, keys_df: DataFrame
    ) -> None:
        """Implement :meth:`replace_groups` for an existing table. ``df`` must match its schema."""

    @abstractmethod
    def add_columns(self, table: str, columns: StructType) -> None:
        """Add columns without rewriting the table. The new columns are null in existing rows."""

    def create_index(self, table: str, column: str) -> None:
        """Create an index on a column, if the backend supports indexes."""

    def in_chunks_of(self, chunk_size: int) -> "Database":
        """Return this database with a write batch size of ``chunk_size`` rows. The stored data is unaffected."""
        if chunk_size < 1:
            raise ValueError("The chunk size must be at least 1")
        return self

    def create(
        self, table: str, df: DataFrame, partition_by: Partitioning = None
    ) -> None:
        """Create the table from ``df``. If it exists, raise :class:`TableExistsError` and leave it unchanged."""
        if self.exists(table):
            raise TableExistsError(f"Table {table} exists already")
        self.replace(table, df, partition_by)

    def create_empty(
        self, table: str, schema: StructType | str, partition_by: Partitioning = None
    ) -> None:
        """Create an empty table, replacing any existing one."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        null_exprs = [
            f"cast(NULL AS {field.dataType.simpleString()}) AS {backquoted(field.name)}"
            for field in schema
        ]
        self.replace(table, self.spark.range(0).selectExpr(*null_exprs), partition_by)

    def rebuild(
        self,
        table: str,
        df: DataFrame,
        schema: StructType,
        partition_by: Partitioning = None,
    ) -> None:
        """Like :meth:`replace`, but use ``schema`` for the table and align ``df`` to it as in :meth:`append`."""
        self.replace(table, self._fitted(table, df, schema), partition_by)

    def append(
        self, table: str, df: DataFrame, partition_by: Partitioning = None
    ) -> None:
        """Append rows without deduplicating, creating the table if needed.

        Columns are matched by name. Missing columns are filled with null; columns not in the table raise an error.
        """
        if self.exists(table):
            self._insert(table, self._fitted(table, df))
        else:
            self.replace(table, df, partition_by)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, emptied: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` in a single commit, leaving the others unchanged.

        Args:
            table: Target table, created if it doesn't exist.
            df: The complete new contents of the affected partitions.
            partition_by: Non-null partition column.
            emptied: Additional partitions to truncate. Requires a string partition column.
        """
        if self.exists(table):
            self._overwrite(table, self._fitted(table, df), partition_by, emptied)
        else:
            self.replace(table, df, partition_by)

    def read_groups(
        self, table: str, buckets: Buckets, keys_df: DataFrame
    ) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, which is evaluated several times and should be materialized."""
        return Lookup(keys_df.select(buckets.key), [buckets.key]).join(
            self.read(table), "left_semi", salted=False
        )

    def replace_groups(
        self, table: str, df: DataFrame, buckets: Buckets, keys_df: DataFrame
    ) -> None:
        """Delete all rows whose key is in ``keys_df`` and insert ``df``, in a single commit.

        Args:
            table: Target table, created if it doesn't exist.
            df: Replacement rows, whose keys must be in ``keys_df``. Keys with no replacement rows are just deleted.
            buckets: The key column, and the bucketing to apply if the table isn't bucketed by that key yet.
            keys_df: Materialized DataFrame containing the key column, with no duplicate keys.
        """
        if self.exists(table):
            self._overwrite_groups(
                table, self._fitted(table, df), buckets, keys_df.select(buckets.key)
            )
        else:
            self.replace(table, df, buckets)

    def describe(self, table: str) -> DataFrame:
        """Return one row per column: ``ordinal``, ``column_name``, ``data_type`` and the table's ``row_count``."""
        table_df = self.read(table)
        structs_sql = ", ".join(
            f"struct({ordinal}L AS ordinal, {sql_text(name)} AS column_name, {sql_text(data_type)} AS data_type)"
            for ordinal, (name, data_type) in enumerate(table_df.dtypes)
        )
        return table_df.selectExpr("count(*) AS row_count").selectExpr(
            f"inline(array({structs_sql}))", "row_count"
        )

    def schema(self, table: str) -> StructType:
        """Return the table schema."""
        return self.read(table).schema

    def _fitted(
        self, table: str, df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        target_schema = schema or self.schema(table)
        input_names = {name.lower(): name for name in df.columns}
        if unknown := input_names.keys() - {
            field.name.lower() for field in target_schema
        }:
            raise ValueError(
                f"Table {table} has no column {', '.join(sorted(input_names[name] for name in unknown))}"
            )
        quoted = {
            name: backquoted(original_name)
            for name, original_name in input_names.items()
        }
        exprs = [
            f"{quoted.get(field.name.lower(), 'NULL')} AS {backquoted(field.name)}"
            for field in target_schema
        ]
        return df.selectExpr(*exprs).to(target_schema)


def validate_identifier(name: str) -> str:
    """Return a table or database name unchanged, or raise ``ValueError`` if it is unsafe to interpolate into SQL."""
    if (
        not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name)
        or len(name) > _MAX_NAME_LENGTH
    ):
        raise ValueError(
            f"{name!r} is not a name of at most {_MAX_NAME_LENGTH} letters, digits and underscores"
        )
    return name


def generate_staging_name() -> str:
    """Generate a unique staging table name."""
    return f"staging_{uuid.uuid4().hex}"
