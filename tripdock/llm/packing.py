"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Planning uses only the histogram of piece lengths, so the plan size depends on the sequence length rather than the
corpus size. Each piece is then assigned to a slot in the plan by its rank among pieces of the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from tripdock.llm.bpe import ID_BYTES, WordCodec
from tripdock.llm.frames import select_id_and_text, materialize
from tripdock.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    pack_bytes,
    concat_ranges,
    unpack_bytes,
)
from tripdock.llm.tasks import (
    VOCABULARY_SLICE_BYTES,
    Columns,
    WorkerCachedModel,
    map_slices,
)
from tripdock.operators.windows import BandedWindow
from tripdock.session import create_local_dataframe

SEQUENCE_LENGTH = 2048

_SLOT_SCHEMA = "slot_length bigint, first_rank bigint, end_rank bigint, copies bigint, first_id bigint, first_offset bigint"


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences: pieces of the given ``lengths``, totalling ``used`` tokens."""

    used: int
    lengths: tuple[int, ...]
    count: int


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    *,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces at multiples of ``capacity``.

    Null or empty text produces one piece containing only ``end_id``. Each input row is treated as a separate
    document, even if its ``doc_id`` is null or duplicated.

    Returns:
        One row per piece: ``doc_id``, ``start`` in the document, ``length``, the document's ``doc_tokens``, and the
        piece's ``ids`` as little-endian 32-bit integers.
    """
    codec = WorkerCachedModel(
        documents.sparkSession, WordCodec(tokenizer_path, in_step=True)
    )

    def tokenize_batch(part: pa.RecordBatch) -> Columns:
        data, offsets = unpack_bytes(codec.get().encode(part["text"]))
        ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, end_id)
        doc_tokens = np.diff(offsets) // ID_BYTES + 1
        n_pieces = -(-doc_tokens // capacity)
        row_idx = segment_ids(n_pieces)
        start = concat_ranges(0, n_pieces) * capacity
        length = np.minimum(doc_tokens[row_idx] - start, capacity)
        return {
            "doc_id": part["doc_id"].take(row_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[row_idx],
            "ids": pack_bytes(
                ids.view(np.uint8), lengths_to_offsets(length) * ID_BYTES
            ),
        }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_slices(
        select_id_and_text(documents), tokenize_batch, schema, VOCABULARY_SLICE_BYTES
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int = SEQUENCE_LENGTH, bands: int = 512
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Both start at 0 and leave no gaps.

    Pieces of equal length are ranked by a hash of ``doc_id`` and ``start``, which also randomizes the corpus order.
    Rows that tie on all three columns get consecutive ranks. Empty input produces empty output.

    Args:
        pieces: Rows with ``doc_id``, ``start`` and ``length``. Other columns pass through, except that existing
            ``sequence_id`` and ``offset`` columns are overwritten.
        capacity: Maximum number of tokens per sequence.
        bands: Number of hash bands used to rank each length in parallel, which avoids skew on common lengths.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length = col("length")
    histogram = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = create_local_dataframe(
        pieces.sparkSession, list(_slots(plan_packs(histogram, capacity))), _SLOT_SCHEMA
    )

    band = pmod(xxhash64("doc_id", "start"), lit(bands)).alias("band")
    banded = pieces.select(
        "length", band, "doc_id", "start", struct("*").alias("piece")
    )
    ranked = BandedWindow(
        ["length"], ["band", "doc_id", "start"], col("band")
    ).with_index(banded, "rank")
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(broadcast(slots), join_condition).selectExpr(
        "piece.*",
        "first_id + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(
    packed_pieces: DataFrame, *, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``capacity``, except those whose length is a power of two, which batch well as they are.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded = rpad("ids", capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build packing patterns from a ``{length: count}`` histogram.

    Pieces are placed longest first into the shortest existing packs, or into new packs if they don't fit. Each length
    splits at most one pattern and creates at most two, so there are at most three patterns per length.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heappop(patterns)
            n_placed = min(remaining, shortest.count)
            heappush(
                patterns,
                PackingPattern(
                    shortest.used + length, (*shortest.lengths, length), n_placed
                ),
            )
            if n_placed < shortest.count:
                heappush(patterns, shortest._replace(count=shortest.count - n_placed))
            remaining -= n_placed
        # No existing pack has room, so fill each new pack with as many pieces of this length as fit.
        per_pack = capacity // length
        for copies, count in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if copies and count:
                heappush(
                    patterns, PackingPattern(copies * length, (length,) * copies, count)
                )
    return sorted(patterns, reverse=True)


def _slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_SCHEMA`` row per pattern and distinct length, mapping a rank range to sequence positions."""
    next_rank: Counter[int] = Counter()
    first_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.count
            yield length, first_rank, next_rank[length], copies, first_id, offset
            offset += copies * length
        first_id += pattern.count
