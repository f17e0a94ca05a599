"""Ordered window functions for groups that may be too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, min_by, struct


@dataclass(frozen=True)
class BandedWindow:
    """A scalable equivalent of ``Window.partitionBy(*by).orderBy(*order)``.

    Each group is range-partitioned into bands. Window functions run within each band, and a one-row summary per band
    propagates results across band boundaries, so a task processes a band instead of a whole group.

    Attributes:
        by: Grouping columns; null is treated as a regular key. May be empty.
        order: Sort columns. Must order each group's rows without ties.
        band: An expression that is non-decreasing in ``order``, such as the high bits of a position.
    """

    by: Sequence[str]
    order: Sequence[str]
    band: Column

    def with_index(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a zero-based row number within each group."""
        return self.with_running_sum(df, output_col, lit(1)).withColumn(
            output_col, col(output_col) - 1
        )

    def with_running_sum(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        *,
        total: str | None = None,
        opening: Column | None = None
    ) -> DataFrame:
        """Add the running sum of a non-null ``value`` and, optionally, the group total in a column named by ``total``.

        The running sum starts from 0, or from ``opening``, an aggregate over the group's first band.
        """
        banded = self._banded(df)
        preceding_bands = self._across_bands().rowsBetween(
            Window.unboundedPreceding, -1
        )
        initial_value = F.first("_opening").over(self._across_bands())
        band_columns = {
            "_carry": initial_value
            + coalesce(F.sum("_sum").over(preceding_bands), lit(0))
        }
        if total:
            band_columns[total] = F.sum("_sum").over(self._all_bands())
        agg_exprs = F.sum(value).alias("_sum"), (
            lit(0) if opening is None else opening
        ).alias("_opening")
        band_summary = (
            banded.groupBy("_band")
            .agg(*agg_exprs)
            .withColumns(band_columns)
            .drop("_sum", "_opening")
        )
        running_sum = F.sum(value).over(
            self._within_band().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        return (
            banded.join(band_summary, "_band")
            .withColumn(output_col, col("_carry") + running_sum)
            .drop("_band", "_carry")
        )

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for the last row of a group. ``value`` must be non-null."""
        banded = self._banded(df)
        band_summary = (
            banded.groupBy("_band")
            .agg(min_by(value, struct(*self.order)).alias("_first"))
            .select("_band", lead("_first").over(self._across_bands()).alias("_carry"))
        )
        next_value = coalesce(lead(value).over(self._within_band()), col("_carry"))
        return (
            banded.join(band_summary, "_band")
            .withColumn(output_col, next_value)
            .drop("_band", "_carry")
        )

    def with_group_summary(self, df: DataFrame, *, first: str, size: str) -> DataFrame:
        """Add a struct of the ``order`` columns from the group's first row, and the group's row count."""
        banded = self._banded(df)
        all_bands = self._all_bands()
        band_summary = (
            banded.groupBy("_band")
            .agg(F.min(struct(*self.order)).alias(first), count("*").alias(size))
            .withColumns(
                {first: F.min(first).over(all_bands), size: F.sum(size).over(all_bands)}
            )
        )
        return banded.join(band_summary, "_band").drop("_band")

    def _banded(self, df: DataFrame) -> DataFrame:
        # Struct fields compare null-safely, so the join and the window share one shuffle without dropping null keys.
        return df.withColumn("_band", struct(*self.by, self.band.alias("_rank")))

    def _within_band(self) -> WindowSpec:
        return Window.partitionBy("_band").orderBy(*self.order)

    def _all_bands(self) -> WindowSpec:
        return Window.partitionBy(*(col("_band")[key] for key in self.by))

    def _across_bands(self) -> WindowSpec:
        return self._all_bands().orderBy("_band._rank")
