"""Remove passages duplicated from earlier documents, using one FM-index per shard.

Streaming every document through every shard would be quadratic, so text is partitioned by content:

1. Each window of words has an *anchor* (a minimizer): the smallest hash of its n-grams. Identical windows have the same
   anchor, and adjacent windows usually do. Text whose anchors occur in no other document is not sent to any shard.
2. The rest is routed to the shard of the first document with the same anchor, which keeps a duplicate passage intact
   and co-locates it with its original.
3. For hot anchors, shared by very many documents, each window is routed by its own hash. It is routed to an earlier
   document in the same batch if one contains it, and otherwise to its first occurrence in the corpus, which is salted
   and indexed in enough shards to spread the load.
4. Each shard indexes the potential source passages and streams the later ones through the index. Hashes only determine
   partitioning; removal is based on matching statistics over the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sort_array,
    struct,
    xxhash64,
)

from tripdock.llm.fm_index import FmIndex
from tripdock.llm.frames import select_id_and_text, shuffle_hash_join, materialize
from tripdock.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    pack_strings,
    concat_ranges,
    run_offsets,
)
from tripdock.llm.tasks import Columns, map_slices, slice_batches
from tripdock.llm.words import TokenizedTexts, chain, sliding_window_reduce
from tripdock.operators.joins import join_aggregate

# ``edition`` is a hash of the text that distinguishes rows with the same id.
_KEYS = ["doc_id", "edition"]
_LOCATION_SCHEMA = "doc_id bigint, edition int, start int"
_RANGE_SCHEMA = f"{_LOCATION_SCHEMA}, stop int"
_PASSAGE_SCHEMA = f"{_LOCATION_SCHEMA}, route bigint, salts int, indexed boolean, searched boolean, text string"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>, text string"

# Long documents are split into blocks of this many words, which may be routed to different shards.
_BLOCK_WORDS = 4096


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window: int = 50,
    crowd: int = 64,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears in a document with a smaller id.

    Windows are matched against the original input, and repeats within a document are kept. Null text is treated as
    empty, and texts shorter than a window are unchanged. Each input row produces one output row. Rows with the same id
    are processed independently and aren't deduplicated against each other; rows with a null id are excluded from
    matching. Empty input produces empty output.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        window: Minimum length of a duplicate passage, in words.
        crowd: Hot-key threshold. Anchors with more occurrences are routed per window. Does not affect the result.
        shard_bytes: Approximate size of the indexed and query text in one shard. Does not affect the result.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` intervals of word positions (``stop`` exclusive), and
        the ``text`` with each interval and its trailing whitespace removed.
    """
    all_texts = select_id_and_text(documents).withColumn("edition", F.hash("text"))
    texts = all_texts.filter("doc_id IS NOT NULL")
    routed = _with_ranges(texts, _route_candidate_ranges(texts, window, crowd))
    passages = map_slices(
        routed, partial(_extract_passages, window=window), _PASSAGE_SCHEMA
    )
    salt = explode(
        expr("if(indexed, sequence(0, salts - 1), array(pmod(hash(doc_id), salts)))")
    )
    salted = (
        passages.withColumn("salt", salt)
        .withColumn("route", xxhash64("route", "salt"))
        .drop("salt", "salts")
    )
    duplicate_ranges = (
        salted.repartition("route")
        .sortWithinPartitions("route", "doc_id")
        .mapInArrow(
            partial(_search_shards, window=window, shard_bytes=shard_bytes),
            _RANGE_SCHEMA,
        )
    )
    annotated = _with_ranges(texts, duplicate_ranges, "left").unionByName(
        all_texts.filter("doc_id IS NULL"), True
    )
    return map_slices(annotated, _remove_ranges, _RESULT_SCHEMA)


def _route_candidate_ranges(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return window ranges that may be duplicates or their sources, with routing keys and index/search flags."""
    runs = materialize(
        map_slices(
            texts,
            partial(_anchor_runs, window=window),
            f"{_RANGE_SCHEMA}, anchor bigint",
        )
    )
    shared_runs = materialize(_filter_shared_keys(runs, ["anchor"]))
    cold_runs = shared_runs.filter(col("occurrences") <= crowd)
    cold_runs = cold_runs.withColumns(
        {"indexed": expr("doc_id < last_doc"), "salts": lit(1)}
    )

    hot_runs = shared_runs.filter(col("occurrences") > crowd).select(
        *_KEYS, "start", "stop", "anchor"
    )
    schema = f"{_RANGE_SCHEMA}, anchor bigint, fingerprint bigint, first_doc bigint, block int, indexed boolean"
    windows = materialize(
        map_slices(
            _with_ranges(texts, hot_runs),
            partial(_hot_key_windows, window=window),
            schema,
        )
    )
    within_batch = windows.filter("indexed OR doc_id > first_doc").withColumn(
        "salts", lit(1)
    )
    first_in_batch = windows.filter("doc_id = first_doc").drop("first_doc", "block")
    # Round down to a power of four so adjacent windows usually get the same salt count and stay in one passage.
    n_salts = F.pow(4, floor(log(4.0, greatest(col("occurrences") / crowd, lit(1)))))
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cross_batch = _filter_shared_keys(
        first_in_batch, ["anchor", "fingerprint"]
    ).withColumns(
        {
            "indexed": expr("doc_id = first_doc"),
            "salts": least(n_salts, lit(n_partitions)).cast("int"),
        }
    )
    route_expr = "xxhash64(first_doc, block, salts) AS route"
    exprs = [
        *_KEYS,
        route_expr,
        "start",
        "stop",
        "salts",
        "indexed",
        "doc_id > first_doc AS searched",
    ]
    return (
        cold_runs.selectExpr(*exprs)
        .union(within_batch.selectExpr(*exprs))
        .union(cross_batch.selectExpr(*exprs))
    )


def _filter_shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose keys occur in multiple documents, and add per-key occurrence statistics."""
    key_stats = df.groupBy(*keys).agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        expr(f"int(max(start) DIV {_BLOCK_WORDS}) AS block"),
        count("*").alias("occurrences"),
    )
    return join_aggregate(df, key_stats.filter("first_doc < last_doc"), keys)


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """Join each text to its ranges as a sorted ``ranges`` array. Such joins in one plan reuse the same shuffle."""
    fields = [name for name in ranges.columns if name not in _KEYS]
    ranges_by_text = ranges.groupBy(*_KEYS).agg(
        sort_array(collect_set(struct(*fields))).alias("ranges")
    )
    return shuffle_hash_join(texts, ranges_by_text, _KEYS, how)


def _unpack_ranges(part: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten ``ranges`` into each element's parent row index and one array per struct field."""
    flat = part["ranges"].flatten()
    fields = {
        field.name: values.to_numpy(False)
        for field, values in zip(flat.type, flat.flatten())
    }
    return (
        segment_ids(pc.list_value_length(part["ranges"]).fill_null(0).to_numpy()),
        fields,
    )


def _take_keys(part: pa.RecordBatch, row_idx: np.ndarray) -> dict[str, pa.Array]:
    return {key: part[key].take(row_idx) for key in _KEYS}


def _anchor_runs(part: pa.RecordBatch, window: int) -> Columns:
    words = TokenizedTexts(part["text"])
    ngram_size = max(1, window // 3)
    n_windows = np.maximum(words.counts - window + 1, 0)
    anchors = sliding_window_reduce(
        sliding_window_reduce(words.hashes(), ngram_size, chain),
        window - ngram_size + 1,
        np.minimum,
    )
    row = segment_ids(n_windows)
    position = concat_ranges(words.offsets[:-1], n_windows)
    anchors = anchors[position].view(np.int64)
    runs = run_offsets(anchors, row)
    first = runs[:-1]
    start = position[first] - words.offsets[row[first]]
    return _take_keys(part, row[first]) | {
        "start": start,
        "stop": start + np.diff(runs),
        "anchor": anchors[first],
    }


def _hot_key_windows(part: pa.RecordBatch, window: int) -> Columns:
    """Expand ``ranges`` into windows, each with the ``first_doc`` and ``block`` of its first occurrence in the batch.

    Duplicates are merged into runs. First occurrences remain single windows and are marked ``indexed`` if the batch
    contains a duplicate.
    """
    words = TokenizedTexts(part["text"])
    row, ranges = _unpack_ranges(part)
    n_windows = ranges["stop"] - ranges["start"]
    row = np.repeat(row, n_windows)
    anchor = np.repeat(ranges["anchor"], n_windows)
    start = concat_ranges(ranges["start"], n_windows)
    fingerprint = sliding_window_reduce(words.hashes(), window, chain)[
        words.offsets[row] + start
    ].view(np.int64)
    doc_id = part["doc_id"].to_numpy()[row]
    window_idx = np.arange(len(row))

    order = np.lexsort((doc_id, fingerprint, anchor))
    group_offsets = run_offsets(anchor[order], fingerprint[order])
    source_idx = np.repeat(order[group_offsets[:-1]], np.diff(group_offsets))[
        np.argsort(order)
    ]
    is_duplicate = doc_id > doc_id[source_idx]
    block = start[source_idx] // _BLOCK_WORDS
    runs = run_offsets(
        row,
        start - window_idx,
        block,
        np.where(is_duplicate, row[source_idx], -1 - window_idx),
    )
    first = runs[:-1]
    return _take_keys(part, row[first]) | {
        "start": start[first],
        "stop": start[first] + np.diff(runs),
        "anchor": anchor[first],
        "fingerprint": fingerprint[first],
        "first_doc": doc_id[source_idx[first]],
        "block": block[first],
        "indexed": np.isin(first, source_idx[is_duplicate]),
    }


def _extract_passages(part: pa.RecordBatch, window: int) -> Columns:
    """Extract the text covered by window ranges, merging overlapping ranges with the same route into one passage."""
    words = TokenizedTexts(part["text"])
    row, ranges = _unpack_ranges(part)
    gaps_before = lengths_to_offsets(
        ranges["start"][1:] >= ranges["stop"][:-1] + window
    )
    first = run_offsets(row, ranges["route"], gaps_before)[:-1]
    first_word_idx = words.offsets[row[first]]
    byte_starts = words.starts[first_word_idx + ranges["start"][first]]
    byte_ends = words.ends[
        first_word_idx + np.maximum.reduceat(ranges["stop"], first) + window - 2
    ]
    text = np.concatenate(
        [
            words.data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
    )
    return {
        **_take_keys(part, row[first]),
        **{
            name: ranges[name][first]
            for name in ("start", "route", "salts", "searched")
        },
        "indexed": np.logical_or.reduceat(ranges["indexed"], first),
        "text": pack_strings(text, lengths_to_offsets(byte_ends - byte_starts)),
    }


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split passages, sorted by route and document, into shards and search each one.

    When a route crosses a shard boundary, its indexed passages are carried over to the next shard.
    """
    buffer, buffered_bytes = [], 0
    for part in slice_batches(batches, max(1, shard_bytes // 8)):
        buffer.append(part)
        buffered_bytes += part["text"].nbytes
        if buffered_bytes >= shard_bytes:
            shard = pa.concat_batches(buffer)
            yield from _search_shard(shard, window)
            carryover = shard.filter(
                pc.and_(shard["indexed"], pc.equal(shard["route"], shard["route"][-1]))
            )
            searched_idx = carryover.schema.get_field_index("searched")
            buffer = [
                carryover.set_column(
                    searched_idx,
                    carryover.field(searched_idx),
                    pa.repeat(False, len(carryover)),
                )
            ]
            buffered_bytes = 0
    if buffer:
        yield from _search_shard(pa.concat_batches(buffer), window)


def _search_shard(shard: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the word ranges in query passages whose windows match an indexed passage from an earlier document."""
    sources = shard.filter(shard["indexed"])
    queries = shard.filter(shard["searched"])
    if not len(sources) or not len(queries):
        return
    source_words = TokenizedTexts(sources["text"])
    query_words = TokenizedTexts(queries["text"])
    vocabulary = source_words.strings().dictionary_encode()
    index = FmIndex(
        vocabulary.indices.to_numpy(),
        source_words.offsets,
        sources["doc_id"].to_numpy(),
        window,
    )
    symbols = (
        pc.index_in(query_words.strings(), vocabulary.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    match_lengths, first_docs = index.matching_statistics(symbols, query_words.offsets)

    row = segment_ids(query_words.counts)
    hits = np.flatnonzero(
        (match_lengths >= window) & (first_docs < queries["doc_id"].to_numpy()[row])
    )
    runs = run_offsets(hits - np.arange(len(hits)), row[hits])
    first = hits[runs[:-1]]
    start = (
        queries["start"].to_numpy()[row[first]]
        + first
        - query_words.offsets[row[first]]
    )
    stop = start + np.diff(runs) + window - 1
    yield pa.record_batch(
        _take_keys(queries, row[first])
        | {"start": start.astype("i4"), "stop": stop.astype("i4")}
    )


def _remove_ranges(part: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(part["text"])
    row, ranges = _unpack_ranges(part)
    starts = words.offsets[row] + ranges["start"]
    max_stops = np.maximum.accumulate(words.offsets[row] + ranges["stop"])
    runs = run_offsets(row, lengths_to_offsets(starts[1:] > max_stops[:-1])[: len(row)])
    row = row[runs[:-1]]
    starts = starts[runs[:-1]]
    stops = max_stops[runs[1:] - 1]
    range_offsets = np.searchsorted(row, np.arange(len(part) + 1))

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[stops], words.text_offsets[row + 1]
    )
    retained = [
        words.data[start:end]
        for start, end in zip(
            [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(words.data)]
        )
    ]
    intervals = pa.StructArray.from_arrays(
        [starts - words.offsets[row], stops - words.offsets[row]], ["start", "stop"]
    )
    return {
        "doc_id": part["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(stops - starts)[range_offsets]),
        "removed": pa.ListArray.from_arrays(range_offsets, intervals),
        "text": pack_strings(
            np.concatenate(retained),
            words.text_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[range_offsets],
        ),
    }
