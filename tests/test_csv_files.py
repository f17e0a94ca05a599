"""Tests for reading CSV files. The malformed and undecodable content is synthetic test data."""

import bz2
import gzip
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.odd_tables import TIMES, TIMES_HEADER
from tests.support import assert_rows_equal, run_sql, trip_files, write_files
from tripdock.audits.deliveries import (
    find_cast_failures,
    compute_file_stats,
    get_first_records,
    validate_files,
)
from tripdock.definitions import load_sql_definition
from tripdock.operators.overview import (
    chunk_row_counts,
    chunk_counts_from_files,
    head,
    shape,
)
from tripdock.schema import MISSING_TOKENS, TRIP_COLUMNS, TRIP_CSV_SCHEMA, CsvSchema
from tripdock.sinks.jdbc import MAX_COLUMNS
from tripdock.sources.csv_files import scan_csv
from tripdock.sources.lines import index_records, record_counts
from tripdock.sources.text_files import read_lines
from tripdock.workspace import get_shared_folder

TRIP_FILES_CTE = "WITH " + load_sql_definition("tripdock.sources", "trip_files")


def test_trip_file_validation_and_casting_match_sql_definition(
    spark, data_dir, tmp_path
):
    scan = scan_csv(
        spark, write_files(tmp_path, trip_files(data_dir)), schema=TRIP_CSV_SCHEMA
    )
    validation_sql = f"""{TRIP_FILES_CTE}
        SELECT file_path, count(row_index) AS records, count(fault) AS bad_records, verdict
        FROM files LEFT JOIN checked USING (file_path) GROUP BY ALL"""
    assert_rows_equal(scan.files, run_sql(data_dir, validation_sql))
    valid_rows_sql = f"{TRIP_FILES_CTE} FROM typed SEMI JOIN (FROM files WHERE verdict = 'sound') USING (file_path)"
    assert_rows_equal(scan.rows(TRIP_COLUMNS), run_sql(data_dir, valid_rows_sql))


def test_schema_is_applied_by_column_name_in_each_file(spark, tmp_path, no_broadcasts):
    folder = write_files(
        tmp_path, {"1.csv": ["b,a", "1,2.0"], "2.csv.gz": ["", "a,c,a", "3,x,9", "4"]}
    )
    df = scan_csv(
        spark, folder, schema=CsvSchema({"a": "bigint", "b": "double"})
    ).table()
    assert df.dtypes[2:] == [("a", "bigint"), ("b", "double"), ("c", "string")]
    assert_rows_equal(
        df,
        [
            ("1.csv", 0, 2, 1.0, None),
            ("2.csv.gz", 0, 3, None, "x"),
            ("2.csv.gz", 1, 4, None, None),
        ],
    )


def test_schema_inference_uses_all_values(spark, tmp_path):
    columns = {
        "gaps": (["1", "NA"], "bigint"),
        "fraction": (["1", "2.5"], "double"),
        "pointed": (["1", "2.0"], "double"),
        "too_big": (["1", "9223372036854775808"], "double"),
        "truth": (["True", "FALSE"], "boolean"),
        "letters": (["Y", "N"], "string"),
        "suffixed": (["1d", "2F"], "string"),
        "times": (["2021-01-01 00:00:00"] * 2, "string"),
        "nothing": (["", "null"], "string"),
    }
    lines = [
        ",".join(columns),
        *(",".join(values[i] for values, _ in columns.values()) for i in (0, 1)),
    ]
    scan = scan_csv(spark, write_files(tmp_path, {"a.csv": lines}))
    assert scan.table(position=()).dtypes == [
        (name, data_type) for name, (_, data_type) in columns.items()
    ]


def test_missing_tokens_become_null_for_all_types_and_are_configurable(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "a.csv": [
                "n,t",
                *(f"{token},{token}" for token in MISSING_TOKENS),
                "-999,-999",
            ]
        },
    )
    types = {"n": "double", "t": "string"}
    default_df = (
        scan_csv(spark, folder, schema=CsvSchema(types)).rows().select("n", "t")
    )
    assert_rows_equal(
        default_df, [(None, None)] * len(MISSING_TOKENS) + [(-999.0, "-999")]
    )

    custom_scan = scan_csv(
        spark, folder, schema=CsvSchema(types, missing_tokens=("-999",))
    )
    assert_rows_equal(
        custom_scan.rows(whole_files=False),
        [("a.csv", len(MISSING_TOKENS), None, None)],
    )


def test_parses_timestamps_without_time_zone_conversion(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": ["t", "2021-03-14 02:30:00", "0001-01-01T00:00:00.000001"]}
    )
    timestamps_df = (
        scan_csv(spark, folder, schema=CsvSchema({"t": "timestamp_ntz"}))
        .rows()
        .select("t")
    )
    assert_rows_equal(
        timestamps_df,
        [(datetime(2021, 3, 14, 2, 30),), (datetime(1, 1, 1, 0, 0, 0, 1),)],
    )


def test_resolves_column_name_collisions(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": ["id,ID,file_path,,x.y", "1,2,3,4,5"]})
    df = scan_csv(spark, folder, schema=CsvSchema({"ID": "bigint"})).table()
    assert df.columns == [
        "file_path",
        "row_index",
        "ID",
        "id_2",
        "file_path_2",
        "unnamed",
        "x.y",
    ]
    assert_rows_equal(df, [("a.csv", 0, 2, 1, 3, 4, 5)])


def test_infers_undeclared_columns_from_accepted_records_only(spark, tmp_path):
    contents = {
        "1.csv": ["n,z,a", "1,2,3"],
        "2.csv": ["n,unused"],
        "3.csv": ["n,a,late", "bad,text,1", "1,2.5,1"],
    }
    scan = scan_csv(
        spark, write_files(tmp_path, contents), schema=CsvSchema({"n": "bigint"})
    )
    assert list(scan.undeclared_columns().items()) == [
        ("z", "bigint"),
        ("a", "bigint"),
        ("unused", "string"),
    ]
    record_level_types = scan.undeclared_columns(whole_files=False)
    assert record_level_types == {
        "z": "bigint",
        "a": "double",
        "unused": "string",
        "late": "bigint",
    }


def test_column_limit_applies_only_to_jdbc_sink(spark, tmp_path, catalog, jdbc):
    column_indices = range(MAX_COLUMNS + 1)
    lines = [
        ",".join(f"c{i}" for i in column_indices),
        ",".join(map(str, column_indices)),
    ]
    scan = scan_csv(spark, write_files(tmp_path, {"a.csv": lines}))
    with pytest.raises(ValueError, match="too many for one table"):
        jdbc.create("wide", scan.table())
    catalog.create("wide", scan.table())
    assert_rows_equal(
        catalog.read("wide").select("c0", f"c{MAX_COLUMNS}"), [(0, MAX_COLUMNS)]
    )
    values_df = scan.undeclared_values().select("column_name", "long_value")
    assert_rows_equal(values_df, [(f"c{i}", i) for i in column_indices])


def test_compression_codecs_line_endings_and_encodings(spark, tmp_path):
    contents = {
        "crlf.csv.gz": b"\xef\xbb\xbfa\r\n1\r\n\r\n2",
        "packed.csv.bz2": bz2.compress(b"a\n3\n"),
        "latin.csv": b"a\ncaf\xe9\n",
        "empty.csv": b"",
    }
    scan = scan_csv(spark, write_files(tmp_path, contents))
    assert_rows_equal(
        scan.table(),
        [("crlf.csv.gz", 0, 1), ("crlf.csv.gz", 1, 2), ("packed.csv.bz2", 0, 3)],
    )
    assert_rows_equal(
        scan.refused,
        [("latin.csv", 1, 1, "bad_records"), ("empty.csv", 0, 0, "no_header")],
    )


def test_scan_fails_on_truncated_gzip_file(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(500_000))).encode())[:-1000]
    )
    with pytest.raises(Exception, match="a.csv.gz"):
        scan_csv(spark, str(tmp_path))


def test_long_fields_with_escaped_quotes_are_not_truncated(spark, tmp_path):
    note = 'a "q", ' * 100_000
    folder = write_files(
        tmp_path, {"a.csv": ["note,n", '"' + note.replace('"', '""') + '",1']}
    )
    assert_rows_equal(scan_csv(spark, folder).table(position=()), [(note, 1)])


def test_quoted_newlines_require_multiline(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv.gz": ["note,n", '"two', 'lines",1', "plain,2"]}
    )
    assert scan_csv(spark, folder).sound.isEmpty()
    df = scan_csv(spark, folder, multiline=True).table()
    assert_rows_equal(df.drop("file_path"), [(0, "two\nlines", 1), (1, "plain", 2)])


@pytest.mark.parametrize("name", ["split.csv", "dealt_out.csv.gz"])
def test_row_indices_are_contiguous_across_partitions(spark, tmp_path, name):
    rng = random.Random(0)
    lines = [
        "number,noise",
        *(f"{i},x{rng.getrandbits(64):x}\n" for i in range(250_001)),
    ]
    df = scan_csv(spark, write_files(tmp_path, {name: lines})).table()
    assert len(df.inputFiles()) > 1
    assert df.filter(col("number") != col("row_index")).isEmpty()
    assert_rows_equal(
        chunk_row_counts(df).select("chunk_id", "row_count"),
        [(0, 100_000), (1, 100_000), (2, 50_001)],
    )
    assert [row["number"] for row in head(df).collect()] == [0, 1, 2, 3, 4]
    assert_rows_equal(shape(df), [(250_001, 4)])


def test_closing_scan_removes_staging_folder(spark, tmp_path):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_dirs = set(shared_dir.glob("csv-*"))
    with scan_csv(spark, write_files(tmp_path, {"a.csv": ["a", "1"]})) as scan:
        assert len(set(shared_dir.glob("csv-*")) - existing_dirs) == 1
    assert set(shared_dir.glob("csv-*")) == existing_dirs
    assert scan.files.count() == 1


def test_audits_of_file_lines_match_sql_definitions(spark, odd_dir, tmp_path):
    lines_df = read_lines(spark, write_files(tmp_path, trip_files(odd_dir)))
    assert_rows_equal(
        validate_files(lines_df),
        run_sql(
            odd_dir, load_sql_definition("tripdock.audits", "file_validation_report")
        ),
    )
    assert_rows_equal(
        compute_file_stats(lines_df),
        run_sql(odd_dir, load_sql_definition("tripdock.audits", "table_shape")),
    )


def test_empty_files_and_special_file_names_are_not_skipped(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c.csv", "d:e/_f/g.csv"]
    folder = write_files(
        tmp_path, dict.fromkeys(names, [TIMES_HEADER, TIMES]) | {"empty.csv": b""}
    )
    expected = [*((name, "sound") for name in names), ("empty.csv", "no_header")]
    for paths in (None, [*names, "empty.csv"]):
        assert_rows_equal(
            scan_csv(spark, folder, paths).files.select("file_path", "verdict"),
            expected,
        )
    assert_rows_equal(
        validate_files(read_lines(spark, folder)).select("file_path", "verdict"),
        expected,
    )


def test_loader_and_audits_strip_bom_only_at_start_of_file(spark, tmp_path):
    contents = {
        "marked": [f"\ufeff{TIMES_HEADER}", TIMES],
        "alone": ["\ufeff ", TIMES_HEADER, TIMES, "\ufeff"],
        "late": ["", f"\ufeff{TIMES_HEADER}", TIMES],
    }
    folder = write_files(tmp_path, contents)
    lines_df = read_lines(spark, folder)
    expected_statuses = [
        ("marked", 1, "sound"),
        ("alone", 2, "bad_records"),
        ("late", 1, "bad_header"),
    ]
    for files_df in (
        scan_csv(spark, folder, schema=TRIP_CSV_SCHEMA).files,
        validate_files(lines_df),
    ):
        assert_rows_equal(
            files_df.select("file_path", "records", "verdict"), expected_statuses
        )
    expected_positions = [("marked", 0), ("alone", 0), ("alone", 1), ("late", 0)]
    for records_df in (index_records(lines_df), get_first_records(lines_df)):
        assert_rows_equal(
            records_df.select("file_path", "row_index"), expected_positions
        )
    assert_rows_equal(
        chunk_counts_from_files(record_counts(lines_df), 1).select(
            "file_path", "first_index"
        ),
        expected_positions,
    )
    assert_rows_equal(
        find_cast_failures(lines_df).select("file_path", "row_index"), [("alone", 1)]
    )


def test_parses_multiline_records_across_block_boundaries(spark, tmp_path):
    notes = [
        f'line\r\n\n"{i}", 1\n' * (50_000 if i == 7 else i % 40) + "."
        for i in range(3000)
    ]
    records = (f"""{i},"{note.replace('"', '""')}"\r""" for i, note in enumerate(notes))
    folder = write_files(tmp_path, {"a.csv.gz": ['\ufeff"n","note"\r', *records]})
    df = scan_csv(spark, folder, multiline=True).table()
    assert_rows_equal(
        df.drop("file_path"), [(i, i, note) for i, note in enumerate(notes)]
    )
