"""A compressed full-text index over integer symbols that computes matching statistics for batches of sequences.

The Burrows-Wheeler transform (Ferragina and Manzini, 2000) is stored in a Huffman-shaped wavelet tree, whose size
scales with the entropy of the text (Claude, Navarro and Ordóñez, 2015). When backward search fails, the match is
shortened to the parent longest common prefix (LCP) interval (Ohlebusch, Gog and Kügel, 2010).
"""

import numpy as np

from tripdock.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges

_LANE_SYMBOLS = 192
_FAN_OUT = 16


class FmIndex:
    """An FM-index over sequences that stores neither the original symbols nor the suffix array.

    Args:
        symbols: The concatenated sequences, as non-negative integers.
        offsets: The sequence boundaries in ``symbols``.
        labels: An integer label for each sequence.
        max_depth: The maximum match length to report.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
    ):
        self._depth = max_depth
        self._separator = int(symbols.max(initial=-1)) + 1
        text = np.insert(symbols.astype(np.int32), offsets[1:], self._separator)
        suffix_array, lcp = _sort_suffixes(text, max_depth)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        frequencies = np.bincount(text)
        self._occurs = frequencies > 0
        self._occurs[self._separator] = False
        alphabet = np.arange(len(frequencies))
        leaf_starts = self._transform.descend(np.zeros_like(alphabet), alphabet)
        self._leaf_to_row = (lengths_to_offsets(frequencies)[:-1] - leaf_starts).astype(
            np.int32
        )
        self._common = lcp
        self._smaller_after = _NextSmallerValueIndex(lcp)
        self._smaller_before = _NextSmallerValueIndex(lcp[::-1])

        # Rows that share their first ``max_depth`` symbols are adjacent. Store each group's minimum label on its rows.
        self._labels, label_ids = np.unique(labels, return_inverse=True)
        label_ids = np.repeat(
            label_ids.astype(np.min_scalar_type(len(labels))), np.diff(offsets) + 1
        )[suffix_array]
        group_offsets = np.flatnonzero(lcp < max_depth)
        self._smallest = np.repeat(
            np.minimum.reduceat(label_ids, group_offsets[:-1]), np.diff(group_offsets)
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and label of the longest match starting at each position of the query sequences.

        Lengths are capped at ``max_depth``. The label is the smallest among the indexed sequences that contain the
        match, and is only meaningful where the length reaches the cap. Negative symbols never match.

        Sequences are split into overlapping lanes of similar length, and backward search is vectorised across lanes.
        """
        symbols = np.where(
            (symbols < 0) | (symbols > self._separator), self._separator, symbols
        )
        lengths = np.zeros(len(symbols), np.int32)
        match_rows = np.zeros(len(symbols), np.int64)
        n_lanes = -(-np.diff(offsets) // _LANE_SYMBOLS)
        sequence_ids = segment_ids(n_lanes)
        starts = offsets[sequence_ids] + concat_ranges(0, n_lanes) * _LANE_SYMBOLS
        pos = (
            np.minimum(
                starts + _LANE_SYMBOLS + self._depth - 1, offsets[sequence_ids + 1]
            )
            - 1
        )
        match_len = np.zeros(len(pos), np.int64)
        rows = np.stack([match_len, match_len + self._size])
        while len(pos):
            symbol = symbols[pos]
            is_indexed = self._occurs[symbol]
            next_rows = (
                self._transform.descend(rows, symbol) + self._leaf_to_row[symbol]
            )
            is_match = is_indexed & (next_rows[0] < next_rows[1])
            rows = np.where(is_match, next_rows, rows)
            match_len = match_len + is_match
            parent_lcp = self._common[rows].max(axis=0)
            match_len = np.where(
                is_match, np.minimum(match_len, self._depth), parent_lcp * is_indexed
            )
            self._widen(
                rows,
                match_len,
                np.flatnonzero((parent_lcp >= match_len) & (match_len > 0)),
            )
            rows[:, match_len == 0] = [[0], [self._size]]

            out_lanes = np.flatnonzero(is_match & (pos < starts + _LANE_SYMBOLS))
            lengths[pos[out_lanes]], match_rows[pos[out_lanes]] = (
                match_len[out_lanes],
                rows[0, out_lanes],
            )
            pos -= is_match | ~is_indexed
            if not (active := pos >= starts).all():
                pos = pos[active]
                starts = starts[active]
                match_len = match_len[active]
                rows = rows.compress(active, axis=1)
        return lengths, self._labels[self._smallest[match_rows]]

    def _widen(
        self, rows: np.ndarray, match_len: np.ndarray, lanes: np.ndarray
    ) -> None:
        """Expand the given lanes' intervals in place to all rows that share their first ``match_len`` symbols."""
        if len(lanes):
            thresholds = match_len[lanes].astype(self._common.dtype)
            rows[0, lanes] = self._size - self._smaller_before.first(
                self._size - rows[0, lanes], thresholds
            )
            rows[1, lanes] = self._smaller_after.first(rows[1, lanes], thresholds)


class WaveletTree:
    """A Huffman-shaped wavelet tree, stored as one bit vector with rank samples per level.

    Each level is partitioned with zeros before ones. Codes that end at a level sort last, so the next level omits them.
    """

    def __init__(self, symbols: np.ndarray):
        self._lengths = huffman_lengths(np.maximum(np.bincount(symbols), 1))
        self._codes = _leaf_codes(self._lengths)
        self._levels = []
        codes = self._codes[symbols]
        for level, n_ending in enumerate(np.bincount(self._lengths[symbols])[1:]):
            bits = np.zeros((len(codes) // 64 + 1) * 64, bool)
            is_one = np.not_equal(codes & (1 << level), 0, out=bits[: len(codes)])
            blocks = np.packbits(bits, bitorder="little").view("<i8")
            rank_samples = lengths_to_offsets(
                np.bitwise_count(blocks.view(np.uint64))
            ).astype(np.int32)
            self._levels.append(
                (blocks, rank_samples, len(codes) - int(rank_samples[-1]))
            )
            order = np.concatenate([np.flatnonzero(~is_one), np.flatnonzero(is_one)])
            codes = codes[order[: len(codes) - n_ending]]

    @property
    def nbytes(self) -> int:
        """The total size in bytes of the bit vectors, their rank samples and the code table."""
        level_bytes = sum(
            blocks.nbytes + rank_samples.nbytes
            for blocks, rank_samples, _ in self._levels
        )
        return level_bytes + self._codes.nbytes + self._lengths.nbytes

    def descend(self, positions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's leaf offset plus its rank, the number of occurrences before the given position.

        The last axis of ``positions`` is aligned with ``symbols``.
        """
        lengths = self._lengths[symbols]
        order = np.argsort(lengths, kind="stable")
        codes = self._codes[symbols[order]]
        cursors = positions.take(order, axis=-1)
        done_counts = np.cumsum(np.bincount(lengths))[:-1]
        for level, (n_done, (blocks, rank_samples, n_zeros)) in enumerate(
            zip(done_counts, self._levels)
        ):
            pos = cursors[..., n_done:]
            block = pos >> 6
            n_ones = rank_samples[block] + np.bitwise_count(
                blocks[block] & ~(-1 << (pos & 63))
            )
            pos -= n_ones
            pos += (codes[n_done:] >> level & 1).astype(bool) * (n_zeros + n_ones - pos)
        leaf_positions = np.empty_like(cursors)
        leaf_positions[..., order] = cursors
        return leaf_positions


def huffman_lengths(weights: np.ndarray) -> np.ndarray:
    """Compute the Huffman code length of each symbol.

    A new node weighs at least the sum of the two smallest weights, so all nodes up to that sum are paired in one step.
    """
    steps = []
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        n_pairs = np.searchsorted(weights, weights[0] + weights[1], "right") // 2
        weights = np.concatenate(
            [weights[: 2 * n_pairs].reshape(-1, 2).sum(axis=1), weights[2 * n_pairs :]]
        )
        steps.append((order, n_pairs))
    lengths = np.zeros(1, np.uint8)
    for order, n_pairs in reversed(steps):
        lengths_by_weight = np.concatenate(
            [np.repeat(lengths[:n_pairs] + 1, 2), lengths[n_pairs:]]
        )
        lengths = np.empty_like(lengths_by_weight)
        lengths[order] = lengths_by_weight
    return lengths


def _leaf_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first prefix codes of the given lengths. On each level, the leaves get the largest values."""
    height = int(lengths.max())
    codes = np.zeros(len(lengths), np.min_scalar_type((1 << height) - 1))
    internal_nodes = np.zeros(1, np.int64)
    for level in range(height):
        leaves = np.flatnonzero(lengths == level + 1)
        nodes = np.concatenate([internal_nodes, internal_nodes | 1 << level])
        internal_nodes, codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
    return codes


class _NextSmallerValueIndex:
    """Finds the next value below a positive threshold using a tree of block minima. Values are right-padded with 0."""

    def __init__(self, values: np.ndarray):
        self._blocks = np.pad(values, (0, _FAN_OUT - len(values) % _FAN_OUT)).reshape(
            -1, _FAN_OUT
        )
        self._minima = (
            _NextSmallerValueIndex(self._blocks.min(axis=1))
            if len(self._blocks) > 1
            else None
        )

    def first(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(starts, _FAN_OUT)
        is_below = (self._blocks[block] < thresholds[:, None]) & (
            np.arange(_FAN_OUT) >= offset[:, None]
        )
        unresolved = np.flatnonzero(~is_below.any(axis=1))
        if len(unresolved):
            block[unresolved] = self._minima.first(
                block[unresolved] + 1, thresholds[unresolved]
            )
            is_below[unresolved] = (
                self._blocks[block[unresolved]] < thresholds[unresolved, None]
            )
        return block * _FAN_OUT + is_below.argmax(axis=1)


def _sort_suffixes(text: np.ndarray, max_depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rotations of a text by a prefix longer than ``max_depth`` symbols, using prefix doubling.

    Returns the suffix array and the LCP array. The latter holds the length of the prefix that each row shares with the
    previous row, capped at ``max_depth``, and is padded with a zero at both ends.
    """
    size = len(text)
    ranks = [text]
    for level in range(max_depth.bit_length()):
        keys = ranks[-1].astype(np.int64) << 32 | np.roll(ranks[-1], -(1 << level))
        suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = lengths_to_offsets(keys[1:] != keys[:-1])
    lcp = np.zeros(size - 1, np.int64)
    for level in reversed(range(max_depth.bit_length())):
        prev, curr = (
            ranks[level].take(starts + lcp, mode="wrap")
            for starts in (suffix_array[:-1], suffix_array[1:])
        )
        lcp += (prev == curr) << level
    return suffix_array, np.pad(
        np.minimum(lcp, max_depth).astype(np.min_scalar_type(max_depth)), 1
    )
