"""Tests for SuperMinHash, and for near-duplicate grouping against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    WORD_PATTERN,
    documents,
    generate_words,
    run_reference_sql,
)
from tests.support import assert_rows_equal
from tripdock.llm import queries
from tripdock.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tripdock.llm.ragged import lengths_to_offsets
from tripdock.llm.superminhash import signatures


def brute_force_groups(rows: list[tuple], width: int = 5) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + width]) for start in starts})
        )
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_early_termination_matches_minimum_over_full_permutations():
    sizes = [1, 2, 9, 40, 700]
    elements = np.random.default_rng(0).integers(0, 2**64, sum(sizes), np.uint64)
    singleton_signatures = signatures(elements, np.arange(len(elements) + 1), 16)
    assert (np.sort(singleton_signatures >> 32) == np.arange(16)).all()
    assert (
        signatures(elements, lengths_to_offsets(sizes), 16)
        == np.minimum.reduceat(singleton_signatures, lengths_to_offsets(sizes)[:-1])
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(0, 2**64, (1000, 80), np.uint64)
    left, right = (
        signatures(subsets.ravel(), np.arange(1001) * 70, 128)
        for subsets in (unions[:, :70], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.75) < 0.005
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 128


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain_words = generate_words(0, 200)
    boundary_words = generate_words(1, 44)
    long_doc = generate_words(2, 40_000)
    texts = [(50 - step, chain_words[10 * step :][:100]) for step in range(10)]
    texts += [(1, boundary_words), (2, boundary_words[:34]), (3, boundary_words[11:])]
    texts += [
        (4, long_doc),
        (-4, long_doc[:35_000]),
        (None, boundary_words),
        (2, boundary_words[:34]),
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in texts]
    rows += [(10, None), (11, ""), (12, " ")]
    rows += [
        (13, "Two Words"),
        (14, "two\n words"),
        (15, "É"),
        (16, "é"),
        (17, "a " * 99),
    ]
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows)), brute_force_groups(rows)
    )


def test_finds_all_matches_in_buckets_with_unmatched_pivots(spark):
    """With one row per LSH band, nearly all documents share buckets, so the exact join must find the matches."""
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmno", rng.randint(5, 10))))
        for doc_id in range(200)
    ]
    expected = brute_force_groups(rows, width=1)
    assert 10 < sum(not row[3] for row in expected) < 150
    assert_rows_equal(
        near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(1, bands=16, band_rows=1)
        ),
        expected,
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(2, "same"), (1, "Same"), (None, "same"), (3, None)])
    )
    expected = [(1, "Same", 1), (None, "same", 2), (3, None, 3)]
    assert_rows_equal(
        deduplicated_df,
        [
            (doc_id, text, *[row_index] * len(CONFLICTING_COLUMNS))
            for doc_id, text, row_index in expected
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        queries.near_dedup(spark, sample_dir),
        run_reference_sql(sample_dir, "near_dedup"),
    )
