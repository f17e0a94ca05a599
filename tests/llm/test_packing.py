"""Tests that sequence packing preserves each document's tokens exactly."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import encode_with_eos, documents
from tests.support import collect_rows, read_table_rows
from tripdock.llm import queries
from tripdock.llm.packing import (
    PackingPattern,
    assemble_sequences,
    pack_pieces,
    plan_packs,
    tokenize_into_pieces,
)
from tripdock.session import create_local_dataframe


def validated_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, and return the token count of each sequence."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_plan_assigns_longest_pieces_first_to_shortest_packs():
    assert plan_packs({7: 1, 5: 3, 2: 2}, 10) == [
        PackingPattern(10, (5, 5), 1),
        PackingPattern(9, (5, 2, 2), 1),
        PackingPattern(7, (7,), 1),
    ]


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**12) for length in range(1, 257)}
    patterns = plan_packs(histogram, 256)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.used == sum(pattern.lengths) <= 256
        for length in pattern.lengths:
            packed_counts[length] += pattern.count
    assert packed_counts == histogram and len(patterns) <= 3 * 256


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, word_file, library
):
    rows = [
        (0, None),
        (1, ""),
        (None, "no id"),
        *[(2, "told twice")] * 2,
        (3, "a " * 23),
        (4, "very long " * 500),
    ]
    rows += [(doc_id, "tied " * (doc_id % 9)) for doc_id in range(5, 60)]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), word_file, end_id=1, capacity=24),
        capacity=24,
        bands=3,
    )
    pieces = collect_rows(packed_df)
    assert max(validated_sequence_lengths(pieces)) == 24
    sequences = {}
    for row in collect_rows(assemble_sequences(packed_df, pad_id=7, capacity=24)):
        sequences[row["sequence_id"]] = ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids[row["n_tokens"] :] == [7] * (
            0 if row["n_tokens"].bit_count() == 1 else 24 - row["n_tokens"]
        )
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], piece["start"] + pos, token)
        for piece in pieces
        for pos, token in enumerate(
            sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        )
    )
    encoded = [(doc_id, encode_with_eos(library, text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in encoded
        for pos, token in enumerate(ids)
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, word_file):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), word_file, end_id=1)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_local_dataframe(
                spark,
                [(1, 0, 2049), (2, 0, None)],
                "doc_id bigint, start bigint, length bigint",
            )
        )


def test_query_packs_all_tokens_with_under_one_percent_padding(
    spark, sample_dir, library
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    token_ids = {
        doc_id: np.array(encode_with_eos(library, text), "<u4")
        for doc_id, text in texts.items()
    }
    pieces = collect_rows(queries.sequence_packing(spark, sample_dir))
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    sequence_lengths = validated_sequence_lengths(pieces)
    assert max(sequence_lengths) <= 2048
    assert (
        sum(map(len, token_ids.values()))
        == sum(sequence_lengths)
        > 0.99 * 2048 * len(sequence_lengths)
    )
