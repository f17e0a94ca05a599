"""Vectorized word shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripdock.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges
from tripdock.llm.words import TokenizedTexts, chain, sliding_window_reduce

_UNSET = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and per-text offsets.

    ASCII letters are lowercased. A text shorter than ``width`` yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still produces one full shingle.
    text_starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + (width - 1) * len(texts), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = sliding_window_reduce(padded, width, chain)[
        concat_ranges(text_starts, counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def signatures(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` slots per set. The probability that a slot matches is the Jaccard similarity.

    Each element generates its own permutation of the slots and assigns ``rank + fraction`` to the slot at each rank.
    An element can therefore be the minimum in only a few slots, which gives lower variance than independent hashes.
    Permutations are generated one rank at a time, stopping once a set's slots are all filled, because later ranks
    cannot produce a smaller value.
    """
    slots = np.full((len(offsets) - 1, size), _UNSET)
    set_ids = segment_ids(np.diff(offsets))
    slot, candidate = _draw_swap_and_value(elements, 0, size)
    np.minimum.at(slots.reshape(-1), set_ids * size + slot, candidate)

    # Large sets have already filled every slot, so permutations are only allocated for small ones.
    is_active = (slots == _UNSET).any(axis=1)[set_ids]
    elements = elements[is_active]
    set_ids = set_ids[is_active]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
    )
    perm_offsets = np.arange(len(elements)) * size
    permutations[perm_offsets + slot[is_active]] = 0
    for rank in range(1, size):
        if not len(elements):
            break
        swap, candidate = _draw_swap_and_value(elements, rank, size)
        slot = permutations[perm_offsets + swap]
        permutations[perm_offsets + swap] = permutations[perm_offsets + rank]
        np.minimum.at(slots.reshape(-1), set_ids * size + slot, candidate)
        is_active = (slots == _UNSET).any(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        perm_offsets = perm_offsets[is_active]
    return slots


def band_keys(signature_rows: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature, followed by a hash of the whole signature."""
    values = signature_rows.view(np.uint64).reshape(len(signature_rows), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64)
    for column in range(values.shape[2]):
        keys = chain(keys, values[:, :, column])
    return np.column_stack([keys, chain(keys.sum(axis=1), num_bands)]).view(np.int64)


def _draw_swap_and_value(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index and value for ``rank``, with the fraction in the low 32 bits."""
    bits = chain(elements, rank).view(np.int64)
    return (
        rank + ((bits & 0xFFFFFFFF) * (size - rank) >> 32),
        rank << 32 | bits >> 32 & 0xFFFFFFFF,
    )
