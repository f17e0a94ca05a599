"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tripdock.session import settings
from tripdock.storage import ScratchFolder
from tripdock.workspace import create_scratch_folder, stage_as_parquet

Materializer = Callable[[DataFrame], DataFrame]

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as bigint, ``text`` with nulls replaced by empty strings, and any ``extra_cols``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), *extra_cols
    )


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def materialize(df: DataFrame, folder: ScratchFolder | None = None) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back, releasing its upstream shuffle files."""
    with settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return stage_as_parquet(df, folder)


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose output is deleted when the ``with`` block exits."""
    with create_scratch_folder(spark, "steps") as parent:
        yield lambda df: materialize(df, ScratchFolder(spark, parent.location, "step"))


def shuffle_hash_join(
    wide_df: DataFrame, narrow_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join with ``narrow_df`` as the build side, to avoid sorting the text in ``wide_df``.

    ``narrow_df`` is expected to have one row per join key.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), list(keys), how)
