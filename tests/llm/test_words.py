"""Tests for word tokenization, word hashing and batch slicing."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import WORD_PATTERN
from tripdock.llm.tasks import slice_batches
from tripdock.llm.words import TokenizedTexts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab \t\n\v\f\r\0\x08\x0e\xa0é", max_size=30), max_size=6
    )
)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert words.strings().to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))


def test_word_hash_depends_on_every_byte():
    distinct_words = {
        "x" * prefix_len + middle + "x" * suffix_len
        for prefix_len in range(80)
        for middle in "x\0y"
        for suffix_len in (0, 1, 70)
    }
    hashes = (
        TokenizedTexts(pa.array([" ".join(distinct_words), "\n".join(distinct_words)]))
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(distinct_words)
    assert (hashes[0] == hashes[1]).all()


def test_batch_slicing_does_not_drop_duplicate_or_split_rows():
    texts = ["x" * 40, None, "", "y" * 1000, "z" * 40, "z" * 70]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(slices, []) == texts and len(slices) == 3
