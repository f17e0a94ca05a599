"""Tests for exact deduplication across batches, restarts and hash collisions."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    build_document_table,
    documents,
    run_reference_sql,
)
from tests.support import assert_rows_equal
from tripdock.llm import queries
from tripdock.llm.exact_dedup import DuplicateIndex, drop_exact_duplicates


def test_detects_late_arriving_duplicates_and_resolves_hash_collisions(spark, tmp_path):
    input_dir = tmp_path / "inbox [1]"
    input_dir.mkdir()
    batches = [
        [(5, "ab"), (6, "cd"), (7, "alone")],
        [(9, "a\tb"), (8, "a b"), (1, "c d "), (2, "ef")],
    ]
    for batch_id, rows in enumerate(batches):
        pq.write_table(build_document_table(rows), input_dir / f"{batch_id}.parquet")
        index = DuplicateIndex(
            spark,
            str(input_dir),
            str(tmp_path / "index"),
            digest=lambda text: F.hex(length(text)),
        )
        index.catch_up()
    groups = {8: (5, 9, 8), 1: (6, 1), 7: (7,), 2: (2,)}
    expected = [
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for keep_id, ids in groups.items()
        for doc_id in ids
    ]
    assert_rows_equal(
        index.decisions().select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    long_text = "very long " * 200_000
    rows = [
        (3, None),
        (2, ""),
        (4, "twice"),
        (4, "twice"),
        (None, "x y"),
        (9, "x\vy"),
        (None, "no id"),
    ]
    rows += [
        (10, "x\xa0y"),
        (11, "X Y"),
        (12, long_text),
        (13, long_text + "\r\n"),
        (14, long_text + "."),
        (4, "other text"),
    ]
    expected = [
        (*rows[row_index], *[row_index] * len(CONFLICTING_COLUMNS))
        for row_index in (1, 2, 5, 6, 7, 8, 10, 11, 12)
    ]
    assert_rows_equal(drop_exact_duplicates(documents(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        queries.exact_dedup(spark, sample_dir),
        run_reference_sql(sample_dir, "exact_dedup"),
    )
