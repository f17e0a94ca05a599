"""Tests for encoding, decoding and token counting against a naive BPE merge and the reference tokenizers."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal, read_table_rows
from tripdock.llm import bpe, queries
from tripdock.llm.merges import MergeTable
from tripdock.llm.ragged import lengths_to_offsets
from tripdock.llm.token_counts import SentencePieceTokenCounter, count_tokens

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(3, "same id")] * 2,
    (None, "no id"),
    (99, "very long " * 60_000),
]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    code_point_ranges = [
        range(0x250),
        range(0x20, 0x7F),
        range(0x250, 0x3100),
        range(0x10000, 0x20000),
        [0x20, 0x27, 0x73],
    ]
    return [
        "".join(
            chr(rng.choice(rng.choice(code_point_ranges)))
            for _ in range(rng.randrange(30))
        )
        for _ in range(count)
    ]


def naive_bpe_merge(symbols: list[int], merges: list[tuple]) -> list[int]:
    table = {(left, right): (rank, merged) for left, right, rank, merged in merges}

    def enumerate_pairs() -> enumerate:
        return enumerate(pairwise(symbols))

    while candidates := [
        (table[pair][0], pos, table[pair][1])
        for pos, pair in enumerate_pairs()
        if pair in table
    ]:
        _, pos, merged = min(candidates)
        symbols = [*symbols[:pos], merged, *symbols[pos + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(8))
def test_both_merge_strategies_apply_lowest_rank_leftmost_first(seed):
    rng = random.Random(seed)
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 20)
    merges = [(*pair, rng.randrange(8), rng.randrange(6)) for pair in pairs]
    sequences = [
        rng.choices(range(6), k=length)
        for length in [0, 1, 2, 600, *rng.choices(range(30), k=50)]
    ]
    table = MergeTable(merges, 6)
    expected = [naive_bpe_merge(sequence, merges) for sequence in sequences]
    assert list(map(table.merge_by_heap, sequences)) == expected
    symbols, offsets = table.merge_in_step(
        np.array(sum(sequences, [])), lengths_to_offsets(list(map(len, sequences)))
    )
    assert [part.tolist() for part in np.split(symbols, offsets[1:-1])] == expected


@pytest.mark.parametrize("in_step", [False, True])
def test_codec_matches_reference_tokenizer_on_arbitrary_unicode(
    word_file, library, monkeypatch, in_step
):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 50)
    codec = bpe.WordCodec(word_file, in_step=in_step)
    per_character_texts = [
        f"a{c}1{c}!'{c}" for c in map(chr, [*range(0x250), *range(0x2000, 0x2030)])
    ]
    for texts in (
        EDGE_CASE_TEXTS,
        random_texts(400),
        per_character_texts,
        EDGE_CASE_TEXTS,
        [""],
        [],
    ):
        expected = [
            library.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        encoded = codec.encode(pa.array(texts, pa.string()))
        assert encoded.to_pylist() == list(map(packed, expected))
        assert codec.decode(encoded).to_pylist() == [
            library.decode(ids, skip_special_tokens=False) for ids in expected
        ]


def test_token_counts_match_sentencepiece_on_arbitrary_unicode(piece_file):
    texts = EDGE_CASE_TEXTS + random_texts(1000)
    model = SentencePieceProcessor(model_file=piece_file)
    assert SentencePieceTokenCounter(piece_file).count(pa.array(texts)).tolist() == [
        len(model.encode(text or "")) for text in texts
    ]


def test_skips_unknown_ids_and_rejects_unsupported_tokenizers(
    word_file, tokenizer_dir, library
):
    decoded = bpe.WordCodec(word_file).decode(pa.array([packed([5, 10**6, 6]), None]))
    assert decoded.to_pylist() == [library.decode([5, 6]), ""]
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordCodec(queries.get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_row_is_encoded_decoded_and_counted(
    spark, word_file, piece_file, library, rows
):
    docs_df = documents(spark, rows)
    model = SentencePieceProcessor(model_file=piece_file)
    encoded = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    decoded = [
        (doc_id, library.decode(tokens, skip_special_tokens=False))
        for doc_id, tokens in encoded
    ]
    assert_rows_equal(bpe.decode(bpe.encode(docs_df, word_file), word_file), decoded)
    assert_rows_equal(
        count_tokens(docs_df, word_file).select("doc_id", "n_tokens"),
        [(row[0], len(row[1])) for row in encoded],
    )
    counts = [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(docs_df, piece_file, limit=2),
        [(*row, row[2] > 2) for row in counts],
    )


def test_queries_match_reference_tokenizers(spark, sample_dir, piece_file, library):
    model = SentencePieceProcessor(model_file=piece_file)
    digests = []
    counts = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        n_pieces = len(model.encode(row["text"]))
        payloads = packed(ids), library.decode(ids, skip_special_tokens=False).encode()
        digests.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        counts.append(
            (row["doc_id"], len(row["text"].encode()), n_pieces, n_pieces > 4096)
        )
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), digests)
    assert_rows_equal(queries.token_counts(spark, sample_dir), counts)
