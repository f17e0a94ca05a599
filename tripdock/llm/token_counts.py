"""Token counting with vectorized BPE merges over each batch's distinct pre-tokens, stored as ragged arrays."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tripdock.llm.bpe import ID_BYTES, WordCodec
from tripdock.llm.frames import select_id_and_text
from tripdock.llm.merges import MergeTable
from tripdock.llm.ragged import lengths_to_offsets, pack_strings, unpack_bytes
from tripdock.llm.tasks import (
    VOCABULARY_SLICE_BYTES,
    Columns,
    WorkerCachedModel,
    map_slices,
)

# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_CODE_POINTS = 0x110000


def count_tokens(
    documents: DataFrame, tokenizer_file: str | os.PathLike, *, limit: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each document, without a shuffle.

    Counts cover the full text and exclude BOS and EOS tokens. A null or empty text has zero bytes and zero tokens.
    Each input row produces one output row, even if ``doc_id`` is null or duplicated.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_file: A ``.model`` file for :class:`SentencePieceTokenCounter`, or a ``.json`` file for ``WordCodec``.
        limit: Documents with more tokens than this are flagged as ``over_limit``.
    """
    counter_cls = (
        WordTokenCounter
        if os.fspath(tokenizer_file).endswith(".json")
        else SentencePieceTokenCounter
    )
    counter = WorkerCachedModel(documents.sparkSession, counter_cls(tokenizer_file))

    def count_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(texts),
            "n_tokens": counter.get().count(texts),
        }

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    counts = map_slices(
        select_id_and_text(documents), count_batch, schema, VOCABULARY_SLICE_BYTES
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


class WordTokenCounter:
    """Token counter for a vocabulary with end-of-word markers."""

    def __init__(self, tokenizer_file: str | os.PathLike):
        self._codec = WordCodec(tokenizer_file, in_step=True)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return pc.binary_length(self._codec.encode(texts)).to_numpy() // ID_BYTES


class SentencePieceTokenCounter:
    """Token counter for a SentencePiece BPE model. The library is only used to load the model file.

    Symbols start as single characters. Adjacent symbols are merged if they form a vocabulary piece, highest score
    first. Each remaining symbol counts as one token if it is a piece, and otherwise falls back to one token per byte.

    Raises:
        ValueError: If the model normalizes text, adds no leading space or has no byte fallback.
    """

    def __init__(self, model_file: str | os.PathLike):
        model = SentencePieceProcessor(model_file=os.fspath(model_file))
        probe = " A  ﬁ\n"
        preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
        if not preserves_text or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback that keeps texts as they are"
            )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        # IDs 0 to 3 are reserved for out-of-vocabulary characters of one to four bytes.
        symbol_ids = {
            symbol: symbol_id
            for symbol_id, symbol in enumerate(
                sorted({*scores, *"".join(scores)}), start=4
            )
        }
        merges = [
            (
                symbol_ids[piece[:split]],
                symbol_ids[piece[split:]],
                ranks[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        ]
        self._tokens = np.array(
            [
                1,
                2,
                3,
                4,
                *(
                    1 if symbol in scores else len(symbol.encode())
                    for symbol in symbol_ids
                ),
            ]
        )
        self._table = MergeTable(merges, len(self._tokens))
        self._symbol_of = np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, np.arange(_CODE_POINTS), "right"
        ).astype(np.int32)
        for symbol, symbol_id in symbol_ids.items():
            if len(symbol) == 1:
                self._symbol_of[ord(symbol)] = symbol_id

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        characters = unpack_bytes(encoded.dictionary)[0].tobytes().decode()
        symbol_ids = self._symbol_of[
            np.frombuffer(characters.encode("utf-32-le"), "<u4")
        ]
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        merged_ids, merged_offsets = self._table.merge_in_step(
            symbol_ids, lengths_to_offsets(lengths)
        )
        token_counts = np.diff(
            lengths_to_offsets(self._tokens[merged_ids])[merged_offsets]
        )
        return np.diff(
            lengths_to_offsets(token_counts[encoded.indices.to_numpy()])[offsets]
        )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and split before every run of spaces, a boundary no piece can span."""
    data, offsets = unpack_bytes(texts)
    if _SPACE_MARK.encode() in data.tobytes():
        data, offsets = unpack_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], 0x20)
    offsets = offsets + lengths_to_offsets(has_text)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_strings(data, boundaries), np.searchsorted(boundaries, offsets)
