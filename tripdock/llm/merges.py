"""Byte-pair encoding (BPE): merge the lowest-ranked adjacent pair, leftmost first, until no merge rule applies."""

from collections.abc import Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from tripdock.llm.ragged import lengths_to_offsets, concat_ranges

_NO_MERGE = 1 << 62
_POSITION_BITS = 32

# Vectorised merging takes one pass per merge, which is quadratic in sequence length. Above this, a heap is faster.
_MAX_VECTORIZED_LENGTH = 512


class MergeTable:
    """The BPE merge rules of a vocabulary, with equivalent heap-based and vectorised methods to apply them.

    Args:
        merges: ``(left, right, rank, merged)`` for each mergeable pair of symbols. Ranks may tie.
        n_symbols: The exclusive upper bound on symbol ids.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int, int]], n_symbols: int):
        self._merges = np.array(merges, np.int64).reshape(-1, 4)
        self._end = n_symbols

    def merge_by_heap(self, symbols: Sequence[int]) -> list[int]:
        """Apply the merges to one sequence using a doubly linked list and a priority queue of pairs.

        A merge invalidates the pairs on either side. Their stale entries stay in the queue and are skipped when
        popped (lazy deletion), because their rank no longer matches the ``pending`` merge at their position.
        """
        merges_by_left = self._by_left_symbol
        size = len(symbols)
        # The end sentinel never merges. At index -1 it also acts as the predecessor of the first symbol.
        symbols = [*symbols, self._end]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        pending = [merges_by_left[left].get(right) for left, right in pairwise(symbols)]
        heap = [(merge[0], position) for position, merge in enumerate(pending) if merge]
        pending.append(None)
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            merge = pending[left]
            if merge is None or merge[0] != rank:
                continue
            right, predecessor = next_pos[left], prev_pos[left]
            merged = symbols[left] = merge[1]
            symbols[right] = pending[right] = None
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor] = left
            merge = pending[left] = merges_by_left[merged].get(symbols[successor])
            if merge:
                heappush(heap, (merge[0], left))
            merge = pending[predecessor] = merges_by_left[symbols[predecessor]].get(
                merged
            )
            if merge:
                heappush(heap, (merge[0], predecessor))
        return [symbol for symbol in symbols[:size] if symbol is not None]

    def merge_in_step(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to a ragged array of sequences and return the resulting symbols and their offsets.

        Each vectorised pass merges the best pair of every sequence, looks up only the two affected pairs, and removes
        finished sequences from the active set. The rare sequence of over 512 symbols falls back to the heap.
        """
        lengths = np.diff(offsets)
        output = np.empty(len(symbols), np.int32)
        output_lengths = np.zeros(len(lengths), np.int64)
        for sequence_id in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            start = offsets[sequence_id]
            merged = self.merge_by_heap(
                symbols[start : offsets[sequence_id + 1]].tolist()
            )
            output[start : start + len(merged)], output_lengths[sequence_id] = (
                merged,
                len(merged),
            )

        active = np.flatnonzero((lengths > 0) & (lengths <= _MAX_VECTORIZED_LENGTH))
        lengths = lengths[active]
        buffer = np.insert(
            symbols[concat_ranges(offsets[active], lengths)].astype(np.int32),
            np.cumsum(lengths),
            self._end,
        )
        priorities = self._priorities[self._find(buffer, np.roll(buffer, -1))]
        while len(active):
            starts = lengths_to_offsets(lengths + 1)[:-1]
            best = np.minimum.reduceat(priorities + np.arange(len(buffer)), starts)
            is_done = best >= _NO_MERGE
            done, counts = active[is_done], lengths[is_done]
            output[concat_ranges(offsets[done], counts)], output_lengths[done] = (
                buffer[concat_ranges(starts[is_done], counts)],
                counts,
            )

            pos = best[~is_done] & ((1 << _POSITION_BITS) - 1)
            buffer[pos] = merged = self._merges[
                self._find(buffer[pos], buffer[pos + 1]), 3
            ]
            priorities[pos] = self._priorities[self._find(merged, buffer[pos + 2])]
            priorities[pos - 1] = self._priorities[self._find(buffer[pos - 1], merged)]
            keep_mask = np.repeat(~is_done, lengths + 1)
            keep_mask[pos + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            buffer = buffer[keep_indices]
            priorities = priorities[keep_indices]
            active = active[~is_done]
            lengths = lengths[~is_done] - 1
        return output[concat_ranges(offsets[:-1], output_lengths)], lengths_to_offsets(
            output_lengths
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row index of each pair in the merge table, or -1 if it is absent."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(self._merges[:, 0] << 32 | self._merges[:, 1])

    @cached_property
    def _priorities(self) -> np.ndarray:
        """Merge ranks, shifted to leave the low bits for a position, with a trailing sentinel for absent pairs."""
        return np.append(self._merges[:, 2] << _POSITION_BITS, _NO_MERGE)

    @cached_property
    def _by_left_symbol(self) -> list[dict[int, tuple[int, int]]]:
        merges_by_left = [{} for _ in range(self._end + 1)]
        for left, right, rank, merged in self._merges.tolist():
            merges_by_left[left][right] = (rank, merged)
        return merges_by_left
