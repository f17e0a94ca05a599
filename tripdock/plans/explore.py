"""Profiling and trial loading of one month of files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tripdock.functions.periods import format_period
from tripdock.operators.overview import chunk_row_counts, head, shape
from tripdock.plans.load import (
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    STORED_POSITION,
    TRIP_TABLE,
    normalize_trip_columns,
)
from tripdock.schema import DEFAULT_CHUNK_SIZE
from tripdock.sinks.database import Database
from tripdock.sources.csv_files import CsvScan
from tripdock.sources.monthly import Deliveries
from tripdock.workspace import materialize

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5


@dataclass(frozen=True)
class ExplorationResult:
    """Profile of a month's valid files, returned by :func:`explore_and_load`.

    Attributes:
        first_rows: The first five records.
        shape: ``row_count`` and ``column_count``.
        types: Mapping from header name to its inferred type and its declared type, if any.
        chunks: ``rows_read``, ``rows_stored``, ``first_index`` and ``last_index`` per chunk size, file and chunk.
    """

    first_rows: list[Row]
    shape: Row
    types: dict[str, tuple[str, str | None]]
    chunks: DataFrame


def explore_and_load(
    database: Database,
    source: Deliveries,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    table: str = TRIP_TABLE,
    chunk_sizes: Sequence[int] = (DEFAULT_CHUNK_SIZE,),
) -> ExplorationResult:
    """Profile a month, write it to a new table, then empty the table and reload it in chunks.

    The table must not exist, which prevents overwriting a real load. Chunks are appended in parallel using the first
    size in ``chunk_sizes``; the report covers every size.
    """
    spark = database.spark
    schema = source.schema
    periods = [format_period(year, month)]
    with source.files(spark, periods) as listing, source.read(listing, periods) as scan:
        with CsvScan(
            listing.only(scan.sound),
            replace(schema, types={}),
            multiline=source.multiline,
        ) as untyped_scan:
            types = {
                name: (inferred, schema.types.get(name))
                for name, inferred in untyped_scan.undeclared_columns().items()
            }
        df = scan.table(position=STORED_POSITION)
        first_rows = head(
            df.filter(col("index") < _PREVIEW_ROWS), _PREVIEW_ROWS, STORED_POSITION
        ).collect()
        table_shape = shape(df.drop(*STORED_POSITION)).first()
        log.info(
            "First rows: %s\nShape: %s\nInferred and declared types: %s",
            first_rows,
            table_shape,
            types,
        )

        database.create(table, df)
        database.create_empty(table, database.schema(table))
        database.in_chunks_of(chunk_sizes[0]).append(table, df)
        chunks = _compare_chunks(
            scan.trips(), normalize_trip_columns(database.read(table)), chunk_sizes
        )
        return ExplorationResult(first_rows, table_shape, types, materialize(chunks))


def _compare_chunks(
    source_df: DataFrame, target_df: DataFrame, chunk_sizes: Sequence[int]
) -> DataFrame:
    join_keys = ["chunk_size", "file_path", "chunk_id"]
    target_counts = chunk_row_counts(target_df, chunk_sizes).select(
        *join_keys, col("row_count").alias("rows_stored")
    )
    joined = (
        chunk_row_counts(source_df, chunk_sizes)
        .join(target_counts, join_keys, "left")
        .fillna({"rows_stored": 0})
    )
    return joined.select(
        *join_keys,
        col("row_count").alias("rows_read"),
        "rows_stored",
        "first_index",
        "last_index"
    )
