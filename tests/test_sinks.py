"""Tests that catalog and JDBC sinks behave consistently and that Parquet exports overwrite all previous output."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import assert_rows_equal
from tripdock.plans.export import export_with_month
from tripdock.session import settings
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.changes import append_missing, upsert
from tripdock.sinks.database import Buckets, TableExistsError
from tripdock.sinks.jdbc import JdbcSettings
from tripdock.sinks.parquet import write_parquet

MIXED_TYPES_SCHEMA = (
    "`index` bigint, Amount double, note string, seen timestamp_ntz, shared boolean"
)
ROWS = [
    (2**53 + 1, 0.1, "é 'q' \"d\" ", datetime(2021, 3, 14, 2, 30, 0, 1), True),
    (None, None, None, None, None),
    (0, -1.5, "", datetime(1969, 12, 31, 23, 59, 59), False),
]


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "n bigint, part string")


def test_write_preserves_values_and_types(spark, database):
    df = spark.createDataFrame(ROWS, MIXED_TYPES_SCHEMA)
    database.create("t", df)
    assert database.read("t").dtypes == df.dtypes
    assert_rows_equal(database.read("t"), ROWS)


def test_create_fails_if_table_exists(database, pairs):
    database.create("a_b", pairs((1, "a")))
    with pytest.raises(TableExistsError):
        database.create("a_b", pairs((2, "b")))
    assert_rows_equal(database.read("a_b"), [(1, "a")])
    assert not database.exists("a__")


def test_create_empty_discards_existing_rows_and_schema(spark, database, pairs):
    database.create("t", spark.createDataFrame(ROWS, MIXED_TYPES_SCHEMA))
    database.create_empty("t", pairs().schema)
    assert_rows_equal(
        database.describe("t"), [(0, "n", "bigint", 0), (1, "part", "string", 0)]
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_append_matches_columns_by_name_and_keeps_duplicates(
    database, pairs, partition_by
):
    database.append("t", pairs((1, "a")), partition_by)
    database.append("t", pairs((1, "a")).select("part", "n"))
    database.append("t", pairs((2, "b")).select("part"))
    with pytest.raises(ValueError, match="no column other"):
        database.append("t", pairs((3, "c")).withColumn("other", lit(1)))
    assert_rows_equal(database.read("t"), [(1, "a"), (1, "a"), (None, "b")])


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_replace_can_read_from_target_table(database, pairs, partition_by):
    database.create("t", pairs((1, "a"), (2, "b")), partition_by)
    database.replace(
        "t", database.read("t").withColumn("n", col("n") + 1), partition_by
    )
    assert_rows_equal(database.read("t"), [(2, "a"), (3, "b")])


def test_write_with_failing_input_leaves_table_unchanged(spark, database, pairs):
    database.create("t", pairs((1, "a")), "part")
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('bad row'), id) AS n", "'a' AS part"
    )
    for write in (
        database.replace,
        database.append,
        lambda table, df: database.replace_partitions(table, df, "part"),
    ):
        with pytest.raises(Exception, match="bad row"):
            write("t", failing_df)
        assert_rows_equal(database.read("t"), [(1, "a")])


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    database, pairs, partition_by
):
    database.create(
        "t",
        pairs((1, "kept"), (1, "kept"), (2, "a/b=c"), (3, "it's ${gone}")),
        partition_by,
    )
    for _ in range(2):
        database.replace_partitions(
            "t", pairs((4, "a/b=c"), (5, "new")), "part", ["it's ${gone}", "never"]
        )
        assert_rows_equal(
            database.read("t"), [(1, "kept"), (1, "kept"), (4, "a/b=c"), (5, "new")]
        )


def test_upsert_and_append_missing_are_idempotent(database, pairs):
    database.create(
        "t",
        pairs((1, "a"), (None, "a"), (2, "b")).withColumn("edition", lit(1)),
        "part",
    )
    for _ in range(2):
        upsert(
            database,
            "t",
            pairs((None, "a"), (3, "c")).withColumn("edition", lit(2)),
            ["n"],
            "part",
        )
        append_missing(
            database,
            "t",
            pairs((2, "b"), (4, "b")).withColumn("edition", lit(3)),
            ["n"],
        )
    assert_rows_equal(
        database.read("t").select("n", "edition"),
        [(1, 1), (None, 2), (2, 1), (3, 2), (4, 3)],
    )


def test_rejects_unsafe_and_unknown_table_names(database, pairs):
    with pytest.raises(ValueError, match="not a name"):
        database.replace('t"; DROP TABLE x', pairs((1, "a")))
    with pytest.raises(LookupError):
        database.read("unknown")


def test_recovers_table_after_interrupted_swap(spark, catalog, pairs):
    catalog.create("t", pairs((1, "a")), "part")
    spark.sql(f"ALTER TABLE {catalog.name}.t RENAME TO {catalog.name}.t__replaced")
    assert_rows_equal(catalog.read("t"), [(1, "a")])


def test_replace_groups_preserves_other_keys_in_same_bucket(database, pairs):
    buckets = Buckets.hashed("part", 2)
    long_key = "x" * 300
    database.create("t", pairs(*enumerate([*"abcd", long_key])), buckets)
    keys = pairs((0, "a"), (0, "b"), (0, "new")).select("part")
    database.replace_groups("t", pairs((7, "a"), (8, "new")), buckets, keys)
    assert_rows_equal(
        database.read("t"), [(7, "a"), (2, "c"), (3, "d"), (4, long_key), (8, "new")]
    )
    assert_rows_equal(
        database.read_groups("t", buckets, keys).select("n"), [(7,), (8,)]
    )


@pytest.mark.parametrize("partition_by", [None, "part", Buckets.hashed("part", 2)])
def test_rebuild_is_atomic_and_fills_missing_columns_with_null(
    spark, database, pairs, partition_by
):
    database.create("t", pairs((1, "a"), (2, "b")), partition_by)
    schema = spark.createDataFrame([], "n double, note string, part string").schema
    with pytest.raises(Exception, match="bad row"):
        database.rebuild(
            "t",
            pairs((3, "c")).selectExpr("raise_error('bad row') AS n", "part"),
            schema,
            partition_by,
        )
    database.rebuild(
        "t", database.read("t").selectExpr("part", "n / 2 AS n"), schema, partition_by
    )
    assert_rows_equal(database.read("t"), [(0.5, None, "a"), (1.0, None, "b")])


def test_append_with_column_subset_is_atomic(
    spark, catalog, tmp_path, pairs, monkeypatch
):
    database = CatalogDatabase(
        spark, f"{catalog.name}_odd", str(tmp_path / "odd %20 place")
    )
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer, *args, **options):
        original_write(writer, *args, **options)
        raise OSError("no answer")

    database.create("t", pairs((1, "a")), Buckets.hashed("part", 1, within="'x/y=z'"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="no answer"):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        database.append("t", pairs((2, "b")).select("part"))
    for df in (pairs(), pairs((3, "c"))):
        database.append("t", df.select("part"))
    assert_rows_equal(database.read("t"), [(1, "a"), (None, "c")])
    assert_rows_equal(
        spark.table(f"{database.name}.t").select("n", "part"), [(1, "a"), (None, "c")]
    )


def test_stale_rows_do_not_reappear_after_failed_partition_drop(
    spark, catalog, pairs, monkeypatch
):
    original_drop = CatalogDatabase._drop_partitions

    def fail_to_drop(database, table, column, partitions):
        if partitions:
            raise OSError("no answer")
        original_drop(database, table, column, partitions)

    catalog.create("t", pairs((1, "a"), (2, "b"), (3, "c")), "part")
    with monkeypatch.context() as patch:
        patch.setattr(CatalogDatabase, "_drop_partitions", fail_to_drop)
        catalog.replace_partitions("t", pairs((9, "a")), "part", ["b"])
    assert_rows_equal(catalog.read("t"), [(9, "a"), (3, "c")])
    catalog.append("t", pairs((4, "b")))
    assert_rows_equal(
        spark.table(f"{catalog.name}.t").select("n", "part"),
        [(9, "a"), (4, "b"), (3, "c")],
    )


def test_jdbc_write_evaluates_input_once_and_read_partitions_evenly(spark, jdbc):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    skewed_df = spark.range(900).selectExpr(
        "if(id < 800, id % 20, id * 50) AS row_index"
    )
    jdbc.create("t", skewed_df.mapInArrow(count_rows, skewed_df.schema))
    jdbc.create_index("t", "row_index")
    assert row_counter.value == 900
    partition_sizes = [
        row["count"]
        for row in jdbc.read("t").groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) <= 340


def test_repeated_task_commit_does_not_duplicate_rows(jdbc, pairs, monkeypatch):
    original_save = DataFrameWriter.save
    staging_tables = []

    def save_twice_on_first_call(writer, **options):
        original_save(writer, **options)
        if not staging_tables:
            original_save(writer, **options | {"mode": "append"})
        staging_tables.append(options["dbtable"].strip('"'))

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    jdbc.create("t", pairs((1, "a"), (1, "a")))
    jdbc.append("t", pairs((2, "b")))
    assert_rows_equal(jdbc.read("t"), [(1, "a"), (1, "a"), (2, "b")])
    assert not any(jdbc.exists(table) for table in staging_tables)


def test_credentials_are_excluded_from_url_and_repr():
    # These are dummy credentials for testing.
    jdbc_settings = JdbcSettings.postgresql(
        "db.example", 5432, "trips", "loader", "p@ss/word"
    )
    assert jdbc_settings.url == "jdbc:postgresql://db.example:5432/trips"
    assert jdbc_settings.properties["password"] == "p@ss/word"
    assert "p@ss" not in repr(jdbc_settings)


def test_export_with_month_overwrites_previous_export(spark, tmp_path):
    rides = spark.createDataFrame(
        [(7, 10), (7, 10), (None, -1)], "day bigint, num_rides bigint"
    )
    export_with_month(rides, 11, str(tmp_path))
    exported_df = export_with_month(rides, 13, str(tmp_path))
    assert exported_df.dtypes[-1] == ("month", "bigint")
    assert_rows_equal(exported_df, [(7, 10, 13), (7, 10, 13), (None, -1, 13)])


def test_export_removes_old_partitions_despite_dynamic_overwrite_mode(
    spark, tmp_path, pairs
):
    location = str(tmp_path / "export [1]")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_parquet(pairs((1, "01"), (2, "02")), location, ["part"])
        assert_rows_equal(
            write_parquet(pairs((3, "02")), location, ["part"]), [(3, "02")]
        )
