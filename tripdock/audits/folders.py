"""Aggregate file counts and sizes for each folder in a directory tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    regexp_extract,
    split,
    transform,
    when,
)


def summarise_folders(entries: DataFrame) -> DataFrame:
    """Summarise a directory listing with ``entry_path``, ``is_file`` and ``size_bytes`` columns.

    Returns one row per ``folder`` with ``direct_entries`` and the recursive ``files``, ``total_bytes`` and
    ``largest_bytes``. Entries are pre-aggregated by parent, so only one row per folder is rolled up to its ancestors.
    """
    file_bytes = when(col("is_file"), col("size_bytes"))
    parent = regexp_extract("entry_path", r"(?s)\A(.*)/", 1)
    parent_stats = entries.groupBy(parent.alias("parent")).agg(
        count("*").alias("entries"),
        count(file_bytes).alias("files"),
        F.sum(file_bytes).alias("total_bytes"),
        F.max(file_bytes).alias("largest_bytes"),
    )
    path_parts = split("parent", "/")
    ancestors = transform(
        path_parts, lambda _, depth: array_join(F.slice(path_parts, 1, depth + 1), "/")
    )
    subtree_stats = (
        parent_stats.withColumn("folder", explode(ancestors))
        .groupBy("folder")
        .agg(
            F.sum(when(col("folder") == col("parent"), col("entries"))).alias(
                "direct_entries"
            ),
            F.sum("files").alias("files"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("largest_bytes").alias("largest_bytes"),
        )
    )
    folders = entries.filter(~col("is_file")).select(col("entry_path").alias("folder"))
    return folders.join(subtree_stats, "folder", "left").fillna(
        0, ["direct_entries", "files", "total_bytes"]
    )
