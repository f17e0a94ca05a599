"""Parquet sink."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripdock.functions.names import quoted_col
from tripdock.operators.partitions import clustered
from tripdock.storage import escape_glob


def write_parquet(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``location`` with ``df`` as Parquet and return a DataFrame that reads the output.

    ``partition_by`` creates one directory per partition value. All existing partitions are removed.
    """
    writer = (
        clustered(df, *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else df.write
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        location, mode="overwrite"
    )
    # An explicit schema prevents partition column type inference and makes empty output readable.
    written_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(location))
    return written_df.select(*(quoted_col(name) for name in df.columns))
