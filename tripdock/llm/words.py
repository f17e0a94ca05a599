"""Vectorized word tokenization and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from tripdock.llm.ragged import lengths_to_offsets, pack_strings, unpack_bytes

WHITE_SPACE = " \t\n\v\f\r"

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_THRESHOLD_BYTES = 64


class TokenizedTexts:
    """A batch of texts split into words. A null text has no words.

    Attributes:
        data: Concatenated UTF-8 bytes of all texts.
        text_offsets: Byte offsets of the texts in ``data``.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        offsets: Per-text offsets into the flattened sequence of words.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = unpack_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._in_word[1:] != self._in_word[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self._in_word) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words as a flat string array."""
        return pack_strings(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = chain(
            lengths.view(np.uint64),
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = chain(hashes[pending], block)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def chain(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values."""
    mixed = first * GOLDEN_GAMMA + second
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) steps. Combined subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
