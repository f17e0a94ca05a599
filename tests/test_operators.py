"""Test the generic operators against pure-Python reference implementations."""

import math
import random
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, floor, shiftright, spark_partition_id

from tests.support import assert_rows_equal
from tripdock.operators.components import connected_components
from tripdock.operators.joins import BROADCAST_BYTES_SETTING, Lookup
from tripdock.operators.quantiles import exact_percentiles
from tripdock.operators.replays import (
    DuplicateIndex,
    count_distinct_rows,
    deduplicate_by_position,
    exclude_positions,
)
from tripdock.operators.windows import BandedWindow
from tripdock.session import create_local_dataframe, settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("band_width", [1, 7, 10**6])
def test_banded_window_results_are_independent_of_band_width(spark, band_width):
    rng = random.Random(0)
    sort_keys = sorted(rng.sample(range(-99, 99), 40))
    rows = [
        (key, sort_key, rng.randint(-5, 5))
        for key in ("a", None)
        for sort_key in sort_keys
    ]
    rows.append(("alone", 0, 3))
    expected = []
    for _, group in groupby(rows, itemgetter(0)):
        group_rows = list(group)
        running_sums = list(accumulate(value for *_, value in group_rows))
        next_values = [value for *_, value in group_rows[1:]] + [None]
        for index, row in enumerate(group_rows):
            expected.append(
                (
                    *row,
                    index,
                    running_sums[index],
                    running_sums[-1],
                    next_values[index],
                    group_rows[0][1],
                    len(group_rows),
                )
            )

    window = BandedWindow(["key"], ["place"], floor(col("place") / band_width))
    df = spark.createDataFrame(rows, "key string, place bigint, value bigint")
    assert_rows_equal(window.with_index(df, "index"), [row[:4] for row in expected])
    running_sum_df = window.with_running_sum(df, "sum", col("value"), total="total")
    assert_rows_equal(
        running_sum_df.select(*df.columns, "sum", "total"),
        [row[:3] + row[4:6] for row in expected],
    )
    assert_rows_equal(
        window.with_next(df, "next", col("value")),
        [row[:3] + row[6:7] for row in expected],
    )
    summary = window.with_group_summary(df, first="first", size="size").withColumn(
        "first", col("first.place")
    )
    assert_rows_equal(summary, [row[:3] + row[7:] for row in expected])


def test_row_numbering_distributes_large_group_across_tasks(spark):
    with settings(spark, NO_COALESCING):
        indexed_df = BandedWindow([], ["id"], shiftright("id", 10)).with_index(
            spark.range(200_000), "index"
        )
        assert indexed_df.filter("id != index").isEmpty()
        assert largest_task_share(indexed_df.filter("id = index")) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    fact_df = spark.range(0, 600, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "string(id) AS name")
    assert_rows_equal(
        Lookup(lookup_df, ["key"]).join(fact_df, how),
        fact_df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_identical_hot_key_rows_across_tasks(
    spark, no_broadcasts
):
    fact_df = spark.range(0, 6400, numPartitions=64).selectExpr("id div 6400 AS key")
    with settings(spark, NO_COALESCING):
        assert (
            largest_task_share(
                Lookup(spark.range(5).toDF("key"), ["key"]).join(fact_df)
            )
            < 0.34
        )


@pytest.mark.parametrize("lookup", [Lookup, Lookup.computed])
def test_lookup_broadcast_threshold_uses_size_in_bytes(spark, lookup):
    with settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        assert lookup(spark.range(0), ["id"]).is_small
        assert lookup(spark.range(100), ["id"]).is_small
        assert not lookup(spark.range(1000), ["id"]).is_small
        assert not lookup(
            spark.range(1).selectExpr("id", "repeat('x', 10000)"), ["id"]
        ).is_small
        assert not lookup(
            spark.range(1).selectExpr("id", "array_repeat(1, 5000)"), ["id"]
        ).is_small


def test_subset_of_large_lookup_is_sized_independently(spark):
    with settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        full_lookup = Lookup.computed(
            spark.range(20).selectExpr("id", "repeat('x', 1000) AS note"), ["id"]
        )
        assert not full_lookup.part("note").is_small
        assert full_lookup.part().is_small
        assert full_lookup.part("note", where="id < 3").is_small


def test_bitmasks_distinguish_positions_at_word_boundaries(spark):
    indexes = [0, 1, 62, 63, 64, 127, 128, 2**63 - 1]
    rows = [(path, index, "kept") for path in "abc" for index in indexes]
    stored_positions = [
        *(("a", index) for index in indexes[::2]),
        *(("b", index) for index in [63, *indexes[1::2]]),
    ]
    df = spark.createDataFrame(stored_positions, "file_path string, row_index bigint")
    assert_rows_equal(count_distinct_rows(df), [(len(indexes),)])
    duplicate_index = DuplicateIndex(df)
    candidate_rows = [("b", 1), ("b", 63), ("b", 63)]
    assert_rows_equal(duplicate_index.files(), [("b",)])
    assert_rows_equal(duplicate_index.suspects(df), candidate_rows)
    assert_rows_equal(
        duplicate_index.others(df),
        [row for row in stored_positions if row not in candidate_rows],
    )
    missing_df = exclude_positions(
        spark.createDataFrame(rows, [*df.columns, "mask"]), df
    )
    assert_rows_equal(
        missing_df, [row for row in rows if row[:2] not in stored_positions]
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_duplicate_index_removal_matches_deduplicate_by_position(
    spark, broadcast_bytes
):
    duplicated_rows = [
        ("a", 0, None),
        ("a", 1, -0.0),
        ("a", None, 1.0),
        (None, 0, 1.0),
        ("", 2**63 - 1, 2.0),
    ]
    unique_rows = [
        ("a", 2, 3.0),
        ("a", 64, -0.0),
        ("b", 0, None),
        ("b", 64, 4.0),
        ("b", 64, 5.0),
        ("b", None, None),
    ]
    for rows in ([*duplicated_rows, *unique_rows, *duplicated_rows], []):
        df = create_local_dataframe(
            spark, rows, "file_path string, row_index bigint, extra double"
        )
        with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
            actual = DuplicateIndex(df).removed_from(df, "extra").collect()
        assert sorted(map(repr, actual)) == sorted(
            map(repr, deduplicate_by_position(df, "extra").collect())
        )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    choices = [-1e300, -2.5, -1e-300, 0.0, 1e-300, 1.0, 1.0, 1.01, 1e300]
    choices += [rng.uniform(-9, 9) for _ in range(20)]
    groups = {size: sorted(rng.choices(choices, k=size)) for size in (1, 2, 7, 300)}
    rows = [(size, value) for size in groups for value in [*groups[size], None]]
    df = spark.createDataFrame(rows, "key int, x double")
    percentiles = {f"p{percent}": percent for percent in (1, 25, 50, 99, 100)}
    expected = [
        (
            size,
            size,
            *(
                values[math.ceil(percent * size / 100) - 1]
                for percent in percentiles.values()
            ),
        )
        for size, values in groups.items()
    ]
    assert_rows_equal(exact_percentiles(df, ["key"], "x", percentiles), expected)


def test_connected_components_merge_across_batches(spark):
    nodes = random.Random(0).sample(range(10**6), 900)
    chain = nodes[:600]
    star = nodes[600:800]
    pairs = nodes[800:]
    edges = [*pairwise(chain), *((star[0], node) for node in star), *batched(pairs, 2)]
    components = [chain, star, *batched(pairs, 2)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        labels = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task=25
        )
    assert_rows_equal(
        labels,
        [(node, min(component)) for component in components for node in component],
    )
