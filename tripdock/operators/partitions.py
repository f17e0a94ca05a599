"""Repartitioning helpers for expensive per-row work and for sizing files in partitioned writes."""

from pyspark.sql import DataFrame


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if its splits would leave most idle. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores / 2 else df
    )


def repartition_across_cores(df: DataFrame, key: str, at_least: int = 1) -> DataFrame:
    """Repartition across all cores regardless of data size. Use when each row represents a whole file or request."""
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, at_least), key
    )


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by output partition. Spark splits large partitions across tasks and coalesces small ones."""
    return df.hint("rebalance", *columns)
