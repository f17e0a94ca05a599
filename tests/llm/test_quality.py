"""Tests for importance resampling: held-out accuracy, sample size, noise distribution and edge cases."""

import math

from pyspark.sql.functions import col, expr

from tests.llm.support import CONFLICTING_COLUMNS, documents, generate_words
from tests.support import assert_rows_equal, collect_rows
from tripdock.llm.quality import ImportanceSampler
from tripdock.llm.queries import read_corpus_table
from tripdock.session import create_local_dataframe

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_separates_held_out_documents_by_quality(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    is_held_out = col("doc_id") % 3 == 0
    scores_df = ImportanceSampler(
        read_corpus_table(spark, sample_dir, "documents"),
        labels_df.filter(~is_held_out),
    ).scores
    held_out_df = scores_df.join(labels_df.filter(is_held_out), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_selects_top_k_sample_keys_with_gumbel_noise(spark):
    docs_df = documents(
        spark, [(doc_id, " ".join(generate_words(doc_id, 8))) for doc_id in range(2000)]
    )
    labels_df = create_local_dataframe(
        spark, [(doc_id, 1) for doc_id in range(500)], LABEL_SCHEMA
    )
    rows = sorted(
        collect_rows(ImportanceSampler(docs_df, labels_df, share=0.3).scores),
        key=lambda row: -row["sample_key"],
    )
    assert [row["kept"] for row in rows] == [True] * 600 + [False] * 1400
    cdf_values = sorted(
        math.exp(-math.exp(row["log_weight"] - row["sample_key"])) for row in rows
    )
    assert max(abs(value - rank / 2000) for rank, value in enumerate(cdf_values)) < 0.04


def test_keeps_edge_case_rows_and_drops_repetitive_spam(spark):
    good_text = " ".join(generate_words(0, 300))
    rows = [
        (0, good_text),
        (1, None),
        (2, ""),
        (None, good_text),
        (3, good_text),
        (3, good_text),
        (4, f"{good_text} " * 300),
        (5, "buy " * 900),
    ]
    labels_df = create_local_dataframe(
        spark,
        [(0, 1), (0, 1), (4, 1), (5, 0), (1, None), (None, 1), (77, 1)],
        LABEL_SCHEMA,
    )
    sampled_df = ImportanceSampler(
        documents(spark, rows), labels_df, share=7 / 8
    ).kept_documents()
    assert_rows_equal(
        sampled_df,
        [
            (*row, *[row_index] * len(CONFLICTING_COLUMNS))
            for row_index, row in enumerate(rows[:-1])
        ],
    )


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark):
    labels_df = create_local_dataframe(spark, [], LABEL_SCHEMA)
    scores_df = ImportanceSampler(
        documents(spark, [(1, "some text"), (2, None)]), labels_df
    ).scores
    assert_rows_equal(
        scores_df.select("doc_id", "log_weight", "kept"),
        [(1, 0.0, True), (2, 0.0, True)],
    )
    assert ImportanceSampler(documents(spark, []), labels_df).scores.count() == 0
