"""Detect rows that represent the same trip: exact duplicates, near-duplicates with clock drift, and refunds.

Such rows are rare, so each audit first filters to candidate rows using a 64-bit hash of the match key. Only the
candidates are shuffled and compared by value, so a false positive adds a little work but never changes the result.
Each audit scans the trips twice, regardless of input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tripdock.functions.nulls import all_not_null
from tripdock.functions.times import epoch_micros
from tripdock.operators.components import connected_components
from tripdock.operators.joins import Lookup, apply_bloom_filter, with_bloom_filter_flag
from tripdock.operators.replays import deduplicate_by_position
from tripdock.operators.windows import BandedWindow
from tripdock.schema import (
    DROPOFF,
    PICKUP,
    POSITION_COLUMNS,
    ROUTE_COLUMNS,
    TRIP_COLUMNS,
)
from tripdock.workspace import materialize, materialize_with_aggregates

REFUND_JOIN_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE_COLUMNS)
RESEND_KEY = ("vendorid", *ROUTE_COLUMNS, "trip_distance", "total_amount")

_BAND_BITS = 18

# Offsets from a grid cell to half of its neighbours; the other half are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Smaller time buckets prune more rows up front, but more rows fall near a boundary and are counted twice.
_CELLS_PER_SPAN = 4


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return rows that equal an earlier row in all trip columns.

    The output includes ``first_path``, ``first_index`` and ``group_size``. Rows are ordered by file, then position;
    replays of the same position count once.
    """
    digest = xxhash64(*TRIP_COLUMNS)
    candidates = apply_bloom_filter(
        trips, digest, _find_duplicate_digests(trips.select(digest.alias("digest")))
    )
    groups = _with_first_member(
        materialize(deduplicate_by_position(candidates, *TRIP_COLUMNS)), TRIP_COLUMNS
    )
    return groups.filter(
        (col("file_path") != col("first_path"))
        | (col("row_index") != col("first_index"))
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Return each refund with the ``charge_path`` and ``charge_index`` of the charge it cancels, or nulls if unmatched.

    A refund matches a charge with the opposite total and the same vendor, timestamps and route. Within each group, the
    k-th refund in file order cancels the k-th charge. Joining on rank avoids enumerating all possible pairs.
    """
    total = col("total_amount")
    match_key = struct(*REFUND_JOIN_KEY, F.abs(total).alias("amount"))
    refund_digests = trips.filter(total < 0).select(xxhash64(match_key).alias("digest"))
    candidates = apply_bloom_filter(
        trips.filter(total != 0), xxhash64(match_key), refund_digests
    )
    deduped = materialize(
        deduplicate_by_position(
            candidates.withColumn("deal", match_key), "deal", "total_amount"
        )
    )
    ranked = materialize(
        _file_order_window(["deal", "total_amount"]).with_index(deduped, "rank")
    )
    charges = ranked.filter(total > 0).select(
        "deal",
        "rank",
        col("file_path").alias("charge_path"),
        col("row_index").alias("charge_index"),
    )
    refunds = ranked.filter(total < 0).join(charges, ["deal", "rank"], "left")
    return refunds.select(*POSITION_COLUMNS, total, "charge_path", "charge_index")


def with_match_candidate_flag(
    trips: DataFrame, flag_column: str
) -> tuple[DataFrame, int]:
    """Flag rows that may match another row as a replay, an exact duplicate, or a refund/charge pair.

    All such matches share vendor, timestamps, route and absolute total, so one pass over those columns finds them,
    with a few false positives. Returns the DataFrame with the flag added and the candidate count from the same pass.
    """
    digest = xxhash64(*REFUND_JOIN_KEY, F.abs("total_amount"))
    digest_counts = trips.groupBy(digest.alias("digest")).count()
    # Rows with a unique digest only need to be counted, so aggregate them under a null digest.
    shared = digest_counts.groupBy(expr("if(count > 1, digest, NULL) AS shared")).agg(
        F.sum("count").alias("size")
    )
    shared, totals = materialize_with_aggregates(
        shared, row_count="zeroifnull(sum(size))"
    )
    return (
        with_bloom_filter_flag(
            trips, digest, shared.select("shared").dropna(), flag_column
        ),
        totals["row_count"],
    )


def resent_trip_groups(trips: DataFrame, drift_seconds: int = 5) -> DataFrame:
    """Return members of groups of two or more linked rows, with ``first_path``, ``first_index`` and ``group_size``.

    Two rows are linked if they have the same vendor, route, distance and total, and both their pickups and their
    dropoffs are at most ``drift_seconds`` apart. Groups are the connected components of these links.

    Rows are bucketed into a pickup-by-dropoff grid with cells as wide as the drift. All rows in a cell are linked, and
    links only cross between neighbouring cells, so the graph has one node per cell, each adding at most four edges.
    """
    drift_us = drift_seconds * 1_000_000
    timed_trips = trips.filter(all_not_null(PICKUP, DROPOFF)).withColumns(
        {"x": epoch_micros(col(PICKUP)), "y": epoch_micros(col(DROPOFF))}
    )
    x = pmod("x", lit(drift_us))
    y = pmod("y", lit(drift_us))
    cell = struct(
        struct(*RESEND_KEY).alias("key"),
        (col("x") - x).alias("x"),
        (col("y") - y).alias("y"),
    )
    candidates = _filter_nearby_pickups(timed_trips, drift_us).withColumns(
        {"cell": cell, "x": x, "y": y}
    )
    points = materialize(deduplicate_by_position(candidates, "cell", "x", "y"))

    cells = (
        points.select("cell")
        .distinct()
        .orderBy("cell")
        .withColumn("node", monotonically_increasing_id())
    )
    points = Lookup.computed(cells, ["cell"]).join(points, salted=False)
    members = points.join(
        connected_components(materialize(_find_linked_cells(points, drift_us))),
        "node",
        "left",
    )
    members = members.select(
        *POSITION_COLUMNS, coalesce("component", "node").alias("component")
    )
    return _with_first_member(members, ["component"]).filter(col("group_size") > 1)


def _filter_nearby_pickups(trips: DataFrame, drift_us: int) -> DataFrame:
    """Keep rows whose pickup time bucket contains, or is within ``drift_us`` of, another row with the same key."""

    def bucket_digest(offset: int) -> Column:
        time = col("x") + offset
        return xxhash64(*RESEND_KEY, time - pmod(time, lit(drift_us * _CELLS_PER_SPAN)))

    digests = trips.select(
        explode(
            array_distinct(array(bucket_digest(-drift_us), bucket_digest(drift_us)))
        ).alias("digest")
    )
    return apply_bloom_filter(trips, bucket_digest(0), _find_duplicate_digests(digests))


def _find_linked_cells(points: DataFrame, drift_us: int) -> DataFrame:
    """Return the edges ``(a, b)`` between neighbouring cells that contain linked rows.

    Measured in the direction from the near cell to the far cell, two points are within the drift if the far point's
    offset in its cell is no greater than the near point's, on both axes. Sweeping one axis with a running minimum of
    the other finds such a pair without pairwise comparisons.
    """
    y_bounds = points.groupBy("cell", "node", "x").agg(
        F.min("y").alias("low"), F.max("y").alias("high")
    )
    pair_sides = [
        struct(lit(dx).alias("dx"), lit(dy).alias("dy"), lit(far).alias("far"))
        for dx, dy in _NEIGHBOUR_OFFSETS
        for far in (0, 1)
    ]
    dx = col("dx")
    dy = col("dy")
    far = col("far")
    near_cell = [
        "cell.key",
        col("cell.x") - far * dx * drift_us,
        col("cell.y") - far * dy * drift_us,
    ]
    sweep_window = Window.partitionBy(*near_cell, dx, dy).orderBy(dx * col("x"))
    y_offsets = dy * col("low"), dy * col("high")
    min_far_point = F.min(
        when(far == 1, struct(least(*y_offsets).alias("depth"), "node"))
    ).over(sweep_window)
    return (
        y_bounds.select(
            "*",
            inline(
                array(*pair_sides).cast(
                    "array<struct<dx bigint, dy bigint, far bigint>>"
                )
            ),
        )
        .withColumn("other", min_far_point)
        .filter((far == 0) & (col("other.depth") <= greatest(*y_offsets)))
        .select(col("node").alias("a"), col("other.node").alias("b"))
        .distinct()
    )


def _find_duplicate_digests(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").count().filter(col("count") > 1).select("digest")


def _file_order_window(partition_by: Sequence[str]) -> BandedWindow:
    return BandedWindow(
        partition_by,
        POSITION_COLUMNS,
        struct("file_path", shiftright("row_index", _BAND_BITS)),
    )


def _with_first_member(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return (
        _file_order_window(partition_by)
        .with_group_summary(df, first="first", size="group_size")
        .select(
            *POSITION_COLUMNS,
            col("first.file_path").alias("first_path"),
            col("first.row_index").alias("first_index"),
            "group_size",
        )
    )
