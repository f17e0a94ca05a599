"""Deduplication by source position (file and row index). Rows sharing a position are identical, so any can be kept.

When only positions are needed, they are packed into 64-bit bitmaps, so up to 64 adjacent positions shuffle as one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    shiftright,
    struct,
)

from tripdock.functions.nulls import all_not_null
from tripdock.operators.joins import Lookup
from tripdock.schema import POSITION_COLUMNS


def deduplicate_by_position(trips: DataFrame, *columns: str) -> DataFrame:
    """Return one row per position with ``file_path``, ``row_index`` and ``columns``. No other columns are shuffled."""
    return trips.select(*POSITION_COLUMNS, *columns).distinct()


def normalize_negative_zeros(trips: DataFrame) -> DataFrame:
    """Convert -0.0 to 0.0 so that rows that skip deduplication match the output of :func:`deduplicate_by_position`."""
    return trips.withColumns(
        {
            name: col(name) + 0.0
            for name, data_type in trips.dtypes
            if data_type == "double"
        }
    )


def count_distinct_rows(trips: DataFrame, *group_by: str) -> DataFrame:
    """Return the ``count`` of distinct positions per group."""
    return (
        _build_position_bitmaps(trips, *group_by)
        .groupBy(*group_by)
        .agg(F.sum(bit_count("mask")).alias("count"))
    )


class DuplicateIndex:
    """An index of the 64-position blocks in a table that contain duplicates.

    Duplicates occur in contiguous ranges, so the index narrows deduplication to a small set of candidate rows.
    """

    def __init__(self, trips: DataFrame):
        duplicate_blocks = _build_position_bitmaps(trips).filter(
            col("row_count") > bit_count("mask")
        )
        self._words = Lookup.computed(
            duplicate_blocks.select("file_path", "word"), ["file_path", "word"]
        )

    @property
    def are_few(self) -> bool:
        """Whether the index is small enough to broadcast, so that rows can be filtered without a shuffle."""
        return self._words.is_small

    def files(self) -> DataFrame:
        """Return each ``file_path`` that has duplicates."""
        return self._words.rows.select("file_path").distinct()

    def suspects(self, trips: DataFrame) -> DataFrame:
        """Return the duplicate candidates: all rows in blocks that contain a duplicate."""
        return self._select(trips, "left_semi")

    def others(self, trips: DataFrame) -> DataFrame:
        """Return the rows not selected by :meth:`suspects`."""
        return self._select(trips, "left_anti")

    def removed_from(self, trips: DataFrame, *columns: str) -> DataFrame:
        """Deduplicate like :func:`deduplicate_by_position`, shuffling only candidates if :attr:`are_few` is true."""
        if not self.are_few:
            return deduplicate_by_position(trips, *columns)
        # The bitmaps don't cover rows with a null position column.
        has_position = all_not_null(*POSITION_COLUMNS)
        candidates = self.suspects(trips).unionByName(
            trips.filter(f"NOT ({has_position})")
        )
        unique_rows = self.others(trips.filter(has_position)).select(
            *POSITION_COLUMNS, *columns
        )
        return normalize_negative_zeros(unique_rows).unionByName(
            deduplicate_by_position(candidates, *columns)
        )

    def _select(self, trips: DataFrame, how: str) -> DataFrame:
        keyed = trips.withColumn("_word", _word_index("row_index"))
        return self._words.join(keyed, how, names={"word": "_word"}, salted=False).drop(
            "_word"
        )


def with_position_flag(
    df: DataFrame,
    other: DataFrame,
    output_col: str,
    position_cols: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Flag rows whose position exists in ``other``. ``position_cols`` names the path and row index on both sides."""
    path_col, index_col = position_cols
    bitmaps = Lookup.computed(
        _build_position_bitmaps(
            other.select(*position_cols).toDF(*POSITION_COLUMNS)
        ).drop("row_count"),
        ["file_path", "word"],
    )
    keyed = df.select(
        col(path_col).alias("file_path"),
        _word_index(index_col),
        _bit_mask(index_col),
        struct("*").alias("row"),
    )
    # Each join key covers only 64 positions, so there are no hot keys to salt.
    return bitmaps.join(keyed, "left", salted=False).selectExpr(
        "row.*", f"zeroifnull(mask) & bit != 0 AS {output_col}"
    )


def exclude_positions(
    df: DataFrame, other: DataFrame, position_cols: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Return the rows whose position doesn't exist in ``other``."""
    return (
        with_position_flag(df, other, "_is_taken", position_cols)
        .filter("NOT _is_taken")
        .drop("_is_taken")
    )


def _build_position_bitmaps(trips: DataFrame, *group_by: str) -> DataFrame:
    grouped = trips.groupBy(*group_by, "file_path", _word_index("row_index"))
    return grouped.agg(
        bit_or(_bit_mask("row_index")).alias("mask"), count("*").alias("row_count")
    )


def _word_index(index_col: str) -> Column:
    return shiftright(index_col, 6).alias("word")


def _bit_mask(index_col: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), (col(index_col) % 64).cast("int")
    ).alias("bit")
