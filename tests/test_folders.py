"""Tests for listing folders and reading their files. The undecodable bytes are synthetic test data."""

from tests.support import assert_rows_equal, write_files
from tripdock.sources.folders import filter_entries, list_entries, list_folder_texts

FILE_CONTENTS = {
    "note.txt": b"one\r\ntwo\rthree\n",
    ".hidden": "\ufeffé".encode(),
    "_empty": b"",
    "wide [1].txt": b"\xff\xfea\x00",
    "skip.py": b"",
    "Skip.py": b"kept",
    "sub/inner.txt": b"inner",
}


def test_lists_all_folder_entries_non_recursively(spark, tmp_path):
    texts_df = list_folder_texts(
        write_files(tmp_path, FILE_CONTENTS),
        spark.sql("SELECT '' AS folder"),
        ["skip.py"],
    )
    assert_rows_equal(
        texts_df.select("name", "is_file", "content", "undecodable"),
        [
            ("note.txt", True, "one\ntwo\nthree\n", False),
            (".hidden", True, "\ufeffé", False),
            ("_empty", True, "", False),
            ("wide [1].txt", True, None, True),
            ("Skip.py", True, "kept", False),
            ("sub", False, None, False),
        ],
    )


def test_files_only_filter_keeps_only_regular_files(spark, tmp_path):
    root = write_files(tmp_path, FILE_CONTENTS)
    (tmp_path / "sub/dangling").symlink_to(tmp_path / "nowhere")
    entries_df = list_entries(root, spark.sql("SELECT 'sub' AS folder"))
    assert entries_df.count() == 2
    assert_rows_equal(
        filter_entries(entries_df, files_only=True),
        [("sub/inner.txt", "sub", "inner.txt", True)],
    )


def test_large_folder_is_read_in_parallel(spark, tmp_path):
    root = write_files(tmp_path, {str(i): str(i).encode() for i in range(12_000)})
    texts_df = list_folder_texts(root, spark.sql("SELECT '' AS folder")).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    summary_df = texts_df.selectExpr("count_if(name = content)", "count(DISTINCT task)")
    assert_rows_equal(summary_df, [(12_000, spark.sparkContext.defaultParallelism)])
