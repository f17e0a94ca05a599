"""Tests for the FM-index and substring deduplication against brute-force implementations."""

import heapq
import random
import re

import numpy as np
import pytest

from tests.llm.support import WORD_PATTERN, documents, generate_words, run_reference_sql
from tests.support import assert_rows_equal, collect_rows
from tripdock.llm import queries
from tripdock.llm.fm_index import FmIndex, WaveletTree, huffman_lengths
from tripdock.llm.ragged import lengths_to_offsets
from tripdock.llm.substring_dedup import remove_repeated_passages
from tripdock.session import settings


def to_ragged_array(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, [])), lengths_to_offsets(list(map(len, sequences)))


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [
        (doc_id, re.findall(WORD_PATTERN, text or "")) for doc_id, text in rows
    ]
    first_seen, results = {}, []
    for doc_id, words in sorted(
        tokenized, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        removed = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for pos, word in enumerate(words) if pos not in removed],
            )
        )
    return sorted(results, key=repr)


def check(spark, rows: list[tuple], window: int, **options) -> None:
    result = collect_rows(
        remove_repeated_passages(documents(spark, rows), window=window, **options)
    )
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            re.findall(WORD_PATTERN, row["text"]),
        )
        for row in result
    ]
    assert sorted(actual, key=repr) == reference_substring_dedup(rows, window)


@pytest.mark.parametrize(
    ("alphabet", "depth"), [(1, 7), (2, 8), (2, 15), (5, 3), (40, 1), (300, 50)]
)
def test_matching_statistics_equal_brute_force_substring_search(alphabet, depth):
    rng = random.Random(depth)
    sources = [rng.choices(range(alphabet), k=length) for length in (1, 0, 5, 300, 120)]
    sources += [sources[3][40:200], sources[4]]
    labels = rng.sample(range(-50, 50), len(sources))
    patterns = [
        rng.choices(range(-1, alphabet + 2), k=90),
        [],
        sources[3] + sources[4][:70],
        sources[3][::-1],
    ]
    substring_labels = {}
    for label, source in sorted(zip(labels, sources), reverse=True):
        substring_labels |= {
            tuple(source[pos : pos + n]): label
            for pos in range(len(source))
            for n in range(1, depth + 1)
        }
    lengths, min_labels = FmIndex(
        *to_ragged_array(sources), np.array(labels), depth
    ).matching_statistics(*to_ragged_array(patterns))
    suffixes = [
        tuple(pattern[pos : pos + depth])
        for pattern in patterns
        for pos in range(len(pattern))
    ]
    assert lengths.tolist() == [
        sum(suffix[:n] in substring_labels for n in range(1, len(suffix) + 1))
        for suffix in suffixes
    ]
    assert all(
        label == substring_labels[suffix]
        for suffix, length, label in zip(suffixes, lengths, min_labels)
        if length == depth
    )


@pytest.mark.parametrize(
    "weights",
    [[7], [1, 1], [1] * 13, [2**n for n in range(40)], [*range(1, 500), 3, 3, 10**6]],
)
def test_huffman_code_lengths_are_optimal(weights):
    lengths = huffman_lengths(np.array(weights)).tolist()
    heap, cost = sorted(weights), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert np.dot(weights, lengths) == cost
    assert sum(2.0**-length for length in lengths) == 1


@pytest.mark.parametrize("size", [1, 63, 64, 65, 1000])
def test_wavelet_tree_rank_matches_prefix_counts(size):
    symbols = np.minimum(np.random.default_rng(size).zipf(1.3, size) - 1, 80)
    tree = WaveletTree(symbols)
    positions = np.arange(size + 1)
    for symbol in range(symbols.max() + 1):
        leaf_positions = tree.descend(positions, np.full(size + 1, symbol))
        assert (leaf_positions - leaf_positions[0]).tolist() == lengths_to_offsets(
            symbols == symbol
        ).tolist()


def test_wavelet_tree_size_scales_with_entropy_not_alphabet_size():
    symbols = np.concatenate(
        [np.random.default_rng(0).geometric(0.5, 500_000), np.arange(4096)]
    )
    probabilities = np.bincount(symbols) / len(symbols)
    entropy = -np.dot(probabilities, np.log2(probabilities))
    assert (
        8 * WaveletTree(symbols).nbytes / len(symbols)
        < 1.5 * (entropy + 1)
        < np.log2(4096) / 2
    )


def test_handles_edge_cases_long_texts_and_threshold_boundary(spark):
    passage = generate_words(0, 50)
    long_doc = generate_words(1, 30_000)
    texts = [
        (7, passage + generate_words(2, 10) + passage),
        (-5, generate_words(3, 60) + passage[:49]),
        (8, generate_words(4, 5) + passage),
        (8, generate_words(4, 5) + passage),
        (8, passage[1:] + generate_words(5, 70)),
        (None, passage),
        (9, [word.upper() for word in passage]),
        (10, long_doc),
        (
            2**62,
            long_doc[:9000]
            + ["edit"]
            + long_doc[9000:9049]
            + ["edit"]
            + long_doc[20_000:],
        ),
    ]
    check(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in texts]
        + [(0, None), (1, ""), (2, " \n")],
        50,
    )


def test_skewed_anchors_and_small_shards_do_not_change_result(spark):
    rng = random.Random(0)
    shared_passage = generate_words(0, 20)
    texts = [rng.choices("abc", k=rng.randrange(40)) for _ in range(60)]
    texts += [
        generate_words(seed, 4)
        + shared_passage[seed % 5 : 20 - seed % 3]
        + generate_words(-seed - 99, 3)
        for seed in range(1, 90)
    ]
    texts += [shared_passage] * 50
    rng.shuffle(texts)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        check(
            spark,
            [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)],
            6,
            crowd=3,
            shard_bytes=2000,
        )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c d"), (2, " x\n\na  b\tc\ny  b c d \n")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3).select(
        "removed", "text"
    )
    assert_rows_equal(
        result_df,
        [
            ([], "a b c d"),
            ([{"start": 1, "stop": 4}, {"start": 5, "stop": 8}], " x\n\ny  "),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    check(spark, [], 50)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        queries.substring_dedup(spark, sample_dir),
        run_reference_sql(sample_dir, "substring_dedup"),
    )
