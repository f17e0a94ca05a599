"""Byte-pair encoding and decoding with a vocabulary that uses end-of-word suffixes and drops whitespace.

Token ids are stored as one binary value per text, four little-endian bytes per id, the layout training jobs
memory-map. Each input row produces one output row; null and duplicate ``doc_id`` values are passed through. Null and
empty texts both encode to an empty sequence. Texts are never truncated.
"""

import json
import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tripdock.llm.frames import select_id_and_text
from tripdock.llm.merges import MergeTable
from tripdock.llm.ragged import lengths_to_offsets, pack_bytes, unpack_bytes
from tripdock.llm.tasks import (
    VOCABULARY_SLICE_BYTES,
    Columns,
    WorkerCachedModel,
    map_slices,
)
from tripdock.llm.words import TokenizedTexts

ID_BYTES = 4

# Printable Latin characters and common punctuation, which NFC normalization leaves unchanged in every Unicode version.
_PLAIN_WORD = regex.compile(r"[\x21-\x7e\xa1-ɏ‐-‧]+")

# The normalizers that the tokenizer file must specify.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_MEMO_ENTRIES = 250_000
_MAX_CACHE_KEY_LENGTH = 48


def encode(documents_df: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of each document. Special tokens are recognized but never added."""
    codec = WorkerCachedModel(documents_df.sparkSession, WordCodec(tokenizer_path))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "ids": codec.get().encode(batch["text"])}

    return map_slices(
        select_id_and_text(documents_df),
        encode_batch,
        "doc_id bigint, ids binary",
        VOCABULARY_SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``decoded`` text; see :meth:`WordCodec.decode`."""
    codec = WorkerCachedModel(encoded_df.sparkSession, WordCodec(tokenizer_path))

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "decoded": codec.get().decode(batch["ids"])}

    return map_slices(
        encoded_df.select("doc_id", "ids"),
        decode_batch,
        "doc_id bigint, decoded string",
    )


def round_trip(documents_df: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""
    codec = WorkerCachedModel(documents_df.sparkSession, WordCodec(tokenizer_path))

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.get().encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "decoded": codec.get().decode(ids),
        }

    schema = "doc_id bigint, ids binary, decoded string"
    return map_slices(
        select_id_and_text(documents_df),
        round_trip_batch,
        schema,
        VOCABULARY_SLICE_BYTES,
    )


class WordCodec:
    """Encodes and decodes arrays of texts. No token spans whitespace, so each distinct word is encoded once.

    Args:
        tokenizer_path: A ``tokenizers`` JSON file for a lowercasing, byte-level BPE model with an end-of-word suffix.
        in_step: Vectorize merges across all uncached words in a batch instead of using a priority queue per word.

    Raises:
        ValueError: If the file defines an unsupported tokenizer.
    """

    def __init__(self, tokenizer_path: str | os.PathLike, *, in_step: bool = False):
        with open(tokenizer_path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        word_suffix = model.get("end_of_word_suffix")
        normalizers = (config["normalizer"] or {}).get("normalizers")
        if not word_suffix or normalizers != _NORMALIZERS or config["decoder"]:
            raise ValueError(
                f"{tokenizer_path} is not a lower-casing BPE tokenizer with word ends"
            )

        vocab = model["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_ids).items()
        }
        self._strings = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))],
            pa.large_string(),
        )
        self._table = MergeTable(
            [
                (vocab[left], vocab[right], rank, vocab[left + right])
                for rank, (left, right) in enumerate(model["merges"])
            ],
            len(id_to_token),
        )
        self._inner_ids = np.array([vocab[char] for char in _byte_alphabet()])
        self._final_ids = np.array(
            [vocab[char + word_suffix] for char in _byte_alphabet()]
        )
        self._special_ids = {
            token: token_id.to_bytes(ID_BYTES, "little")
            for token, token_id in special_ids.items()
        }
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._pre_token = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self._text_steps = json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        self._in_step = in_step
        self._known_words = _TokenCache()
        self._known_pre_tokens = _TokenCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts into a binary array of packed token ids."""
        words = TokenizedTexts(texts)
        distinct = words.strings().dictionary_encode()
        encoded = self._known_words.values(
            distinct.dictionary.to_numpy(False).tolist(), self._encode_words
        )
        data, offsets = unpack_bytes(
            pa.array(encoded, pa.large_binary()).take(distinct.indices)
        )
        return pack_bytes(data, offsets[words.offsets])

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row's ids into space-separated tokens. Unknown ids are skipped; null is treated as empty."""
        data, offsets = unpack_bytes(encoded)
        ids = data.view("<u4")
        offsets = offsets // ID_BYTES
        in_vocab = ids < len(self._strings)
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        tokens = pa.LargeListArray.from_arrays(offsets, self._strings.take(ids))
        return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not self._special.search(" ".join(words)):
            return self._encode_ordinary(words)
        splits = [self._special.split(word) for word in words]
        ordinary_parts = [part for split in splits for part in split[::2]]
        ids_by_part = (
            dict(zip(ordinary_parts, self._encode_ordinary(ordinary_parts)))
            | self._special_ids
        )
        return [b"".join(ids_by_part[part] for part in split) for split in splits]

    def _encode_ordinary(self, words: list[str]) -> list[bytes]:
        is_plain = _PLAIN_WORD.fullmatch
        split_plain = self._pre_token.findall
        splits = [
            split_plain(word.lower()) if is_plain(word) else self._split_any(word)
            for word in words
        ]
        encoded = iter(
            self._known_pre_tokens.values(
                list(chain.from_iterable(splits)), self._merge
            )
        )
        return [b"".join(islice(encoded, len(split))) for split in splits]

    def _split_any(self, word: str) -> list[str]:
        """Pre-tokenize a word with the ``tokenizers`` library, whose Unicode tables sometimes differ from Python's."""
        normalized = self._text_tools.normalizer.normalize_str(word)
        pre_tokens = self._text_tools.pre_tokenizer.pre_tokenize_str(normalized)
        return [normalized[start:end] for _, (start, end) in pre_tokens]

    @cached_property
    def _text_tools(self) -> Tokenizer:
        return Tokenizer.from_str(self._text_steps)

    def _merge(self, pre_tokens: list[str]) -> list[bytes]:
        data, offsets = unpack_bytes(pa.array(pre_tokens, pa.large_string()))
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        if self._in_step:
            ids, offsets = self._table.merge_in_step(symbols, offsets)
        else:
            flat_symbols = symbols.tolist()
            bounds = offsets.tolist()
            merged = [
                self._table.merge_by_heap(flat_symbols[start:stop])
                for start, stop in zip(bounds, bounds[1:])
            ]
            ids = np.fromiter(chain.from_iterable(merged), np.int32)
            offsets = lengths_to_offsets(list(map(len, merged)))
        return (
            pack_bytes(ids.astype("<u4").view(np.uint8), offsets * ID_BYTES)
            .to_numpy(False)
            .tolist()
        )


class _TokenCache:
    """Bounded cache of token ids for short strings. Evicts the newest entries, since frequent strings appear early."""

    def __init__(self):
        self._known: dict[str, bytes] = {}

    def values(
        self, keys: Sequence[str], compute: Callable[[list[str]], list[bytes]]
    ) -> list[bytes]:
        """Return the value for each key, resolving all cache misses with a single call to ``compute``."""
        cached = list(map(self._known.get, keys))
        missing_keys = list(
            {key: None for key, value in zip(keys, cached) if value is None}
        )
        if not missing_keys:
            return cached
        computed = dict(zip(missing_keys, compute(missing_keys)))
        if len(self._known) > _MEMO_ENTRIES:
            for _ in range(len(self._known) - 2 * _MEMO_ENTRIES // 3):
                self._known.popitem()
        self._known.update(
            entry
            for entry in computed.items()
            if len(entry[0]) <= _MAX_CACHE_KEY_LENGTH
        )
        return [
            computed[key] if value is None else value
            for key, value in zip(keys, cached)
        ]


def _byte_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet. Visible bytes map to themselves, and the rest to code points from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]
