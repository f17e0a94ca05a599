"""Reconcile loaded data with its source files, checking for missing, extra and out-of-month rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    least,
    lit,
    month,
    sequence,
    shiftright,
    struct,
    when,
    year,
    zeroifnull,
)

from tripdock.functions.periods import (
    file_fleet,
    file_period,
    monthly_path,
    month_index_to_period,
    period_to_month_index,
    with_period,
)
from tripdock.operators.windows import BandedWindow
from tripdock.schema import PICKUP, POSITION_COLUMNS, TRIP_COLUMNS, TRIP_CSV_SCHEMA
from tripdock.sources.lines import LineTable, extract_file_headers, with_row_index
from tripdock.workspace import materialize

_BAND_BITS = 20


def reconcile(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare the valid records of delivered files with the stored rows, by position and all 18 trip columns.

    For each file on either side, returns ``source_rows``, ``stored_rows``, ``not_stored``, ``surplus`` and a ``status``
    of ``not_loaded``, ``no_source``, ``match`` or ``mismatch``. Rows of files present on only one side are just
    counted, so checking a few deliveries against a long history doesn't shuffle that history.
    """
    stored_counts = trips.groupBy("file_path").agg(count("*").alias("stored_rows"))
    table = LineTable(
        lines,
        TRIP_CSV_SCHEMA,
        extract_file_headers(lines, TRIP_CSV_SCHEMA).join(
            stored_counts, "file_path", "full"
        ),
    )
    unloaded_counts = (
        table.parsed(where="stored_rows IS NULL")
        .groupBy("file_path", "fault")
        .count()
        .selectExpr(
            "file_path", "if(fault IS NULL, count, 0) AS in_source", "0 AS in_table"
        )
    )
    on_both_sides = "records > 0 AND stored_rows > 0"
    version_counts = _count_versions(
        table.parsed(TRIP_COLUMNS, where=on_both_sides),
        table.headers.part(where=on_both_sides).join(trips, "left_semi"),
    )
    counts = (
        version_counts.union(unloaded_counts)
        .groupBy("file_path")
        .agg(
            F.sum("in_source").alias("source_rows"),
            F.sum(least("in_source", "in_table")).alias("matched"),
        )
    )
    status = (
        when(col("stored_rows") == 0, "not_loaded")
        .when(col("records").isNull(), "no_source")
        .when((col("not_stored") == 0) & (col("surplus") == 0), "match")
        .otherwise("mismatch")
    )
    return (
        table.files.join(counts, "file_path", "left")
        .fillna(0, ["source_rows", "stored_rows", "matched"])
        .withColumn("not_stored", col("source_rows") - col("matched"))
        .withColumn("surplus", col("stored_rows") - col("matched"))
        .select(
            "file_path",
            "source_rows",
            "stored_rows",
            "not_stored",
            "surplus",
            status.alias("status"),
        )
    )


def find_missing_months(paths: DataFrame) -> DataFrame:
    """Return each fleet's months with no known ``file_path``, from its first month through the latest of any fleet.

    Each row has ``fleet``, ``period``, ``expected_path`` and ``previous_period``, the last month before the gap.
    """
    files = materialize(paths.select("file_path").distinct())
    fleet_months = files.select(
        file_fleet(col("file_path")).alias("fleet"),
        period_to_month_index(file_period(col("file_path"))).alias("number"),
    ).dropna()
    next_available_month = lead("number").over(
        Window.partitionBy("fleet").orderBy("number")
    )
    latest_month = fleet_months.agg(F.max("number")).scalar()
    return (
        fleet_months.withColumn("gap_end", next_available_month - 1)
        .withColumn("gap_end", coalesce("gap_end", latest_month))
        .filter(col("gap_end") > col("number"))
        .withColumn("lacking", explode(sequence(col("number") + 1, "gap_end")))
        .withColumn("period", month_index_to_period(col("lacking")))
        .select(
            "fleet",
            "period",
            monthly_path(col("fleet"), col("period")).alias("expected_path"),
            month_index_to_period(col("number")).alias("previous_period"),
        )
    )


def find_index_gaps(trips: DataFrame) -> DataFrame:
    """Return each file's missing or duplicated row index ranges, with ``first_index``, ``last_index`` and ``copies``.

    Each row is counted at its own position and at the preceding one. This finds where the copy count changes without
    sorting a file or enumerating the positions in a gap, so only those few boundaries need to be sorted.
    """
    row_index = col("row_index")
    increments = array(
        struct(
            row_index.alias("position"), lit(1).alias("here"), lit(0).alias("after")
        ),
        struct(
            (row_index - 1).alias("position"),
            lit(0).alias("here"),
            lit(1).alias("after"),
        ),
    )
    position_counts = (
        trips.select("file_path", inline(increments))
        .unionByName(
            trips.select("file_path")
            .distinct()
            .selectExpr("*", "-1 AS position", "0 AS here", "0 AS after")
        )
        .groupBy("file_path", "position")
        .agg(F.sum("here").alias("here"), F.sum("after").alias("copies"))
    )
    boundaries = materialize(
        position_counts.filter((col("here") != col("copies")) | (col("position") == -1))
    )
    file_window = BandedWindow(
        ["file_path"], ["position"], shiftright("position", _BAND_BITS)
    )
    return (
        file_window.with_next(boundaries, "last_index", col("position"))
        .filter(col("last_index").isNotNull() & (col("copies") != 1))
        .select(
            "file_path",
            (col("position") + 1).alias("first_index"),
            "last_index",
            "copies",
        )
    )


def count_out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Count each monthly file's pickups before, in and after the month in its name, with its min and max pickup."""
    pickup_month = year(PICKUP) * 12 + month(PICKUP) - 1
    monthly_stats = trips.groupBy("file_path", pickup_month.alias("pickup_month")).agg(
        count("*").alias("trips"),
        F.min(PICKUP).alias("earliest"),
        F.max(PICKUP).alias("latest"),
    )
    month_offset = col("pickup_month") - period_to_month_index(col("period"))
    buckets = {
        "before_month": month_offset < 0,
        "in_month": month_offset == 0,
        "after_month": month_offset > 0,
        "no_pickup": col("pickup_month").isNull(),
    }
    return (
        with_period(materialize(monthly_stats))
        .groupBy("file_path", "period")
        .agg(
            F.sum("trips").alias("row_count"),
            *(
                F.sum(when(condition, col("trips")).otherwise(0)).alias(name)
                for name, condition in buckets.items()
            ),
            F.min("earliest").alias("earliest_pickup"),
            F.max("latest").alias("latest_pickup"),
        )
    )


def _count_versions(records: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the ``file_path`` and the ``in_source`` and ``in_table`` counts for each distinct position and trip."""
    source = with_row_index(
        records.selectExpr(
            "file_path", "line_id", "int(fault IS NULL) AS good", *TRIP_COLUMNS
        )
    )
    # Grouping instead of joining combines replayed rows before the shuffle and makes the comparison null-safe.
    return (
        source.unionByName(trips.withColumn("stored", lit(1)), allowMissingColumns=True)
        .groupBy(*POSITION_COLUMNS, *TRIP_COLUMNS)
        .agg(
            zeroifnull(F.sum("good")).alias("in_source"),
            count("stored").alias("in_table"),
        )
        .select("file_path", "in_source", "in_table")
    )
