"""Basic table profiling: row preview, shape and per-chunk row counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from tripdock.schema import DEFAULT_CHUNK_SIZE, POSITION_COLUMNS


def head(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Return the first rows, in source order by default. Each task keeps only its top N, which avoids a full sort."""
    return df.orderBy(*order_by).limit(num_rows)


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).cast("bigint").alias("column_count"),
    )


def chunk_id(row_index: Column, chunk_size: int = DEFAULT_CHUNK_SIZE) -> Column:
    """Return a record's zero-based chunk ID, where each chunk holds ``chunk_size`` consecutive records."""
    if chunk_size < 1:
        raise ValueError("The chunk size must be at least 1")
    return call_function("div", row_index, lit(chunk_size))


def chunk_row_counts(
    df: DataFrame, chunk_sizes: Sequence[int] = (DEFAULT_CHUNK_SIZE,)
) -> DataFrame:
    """Compute ``row_count``, ``first_index`` and ``last_index`` per ``chunk_size``, ``file_path`` and ``chunk_id``."""
    chunk_structs = [
        struct(
            lit(size).cast("bigint").alias("chunk_size"),
            chunk_id(col("row_index"), size).alias("chunk_id"),
        )
        for size in dict.fromkeys(chunk_sizes)
    ]
    return (
        df.select(*POSITION_COLUMNS, inline(array(*chunk_structs)))
        .groupBy("chunk_size", "file_path", "chunk_id")
        .agg(
            count("*").alias("row_count"),
            F.min("row_index").alias("first_index"),
            F.max("row_index").alias("last_index"),
        )
    )


def chunk_counts_from_files(
    files: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Derive :func:`chunk_row_counts` for complete files using only each file's ``records`` count."""
    chunk_ids = explode(sequence(lit(0), chunk_id(col("records") - 1, chunk_size)))
    first_index = col("chunk_id") * chunk_size
    row_count = least(col("records") - first_index, lit(chunk_size))
    return (
        files.filter("records > 0")
        .withColumn("chunk_id", chunk_ids)
        .select(
            lit(chunk_size).cast("bigint").alias("chunk_size"),
            "file_path",
            "chunk_id",
            row_count.alias("row_count"),
            first_index.alias("first_index"),
            (first_index + row_count - 1).alias("last_index"),
        )
    )
