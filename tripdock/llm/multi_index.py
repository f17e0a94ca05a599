"""Approximate nearest neighbour search by inner product with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of codes is the vector's cell. A query probes
cells, nearest first, until it has enough candidates, which are then reranked on the original vectors.

Cells are range-partitioned into shards of bounded size, so an oversized cell spans several shards. Queries are
cogrouped with the shards they probe, in blocks of bounded size. Only the codebooks and the cell sizes, both of fixed
size, are sent to every task.
"""

import math
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    expr,
    max_by,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tripdock.llm.frames import materialize
from tripdock.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from tripdock.llm.tasks import Columns, WorkerCachedModel, map_slices

_MAX_CENTROIDS = 512
_ENTRIES_PER_CELL = 16
_KMEANS_ITERATIONS = 12
_BATCH_ROWS = 256

# Matrix products only shortlist candidates. This relative tolerance far exceeds their rounding error, so rounding
# cannot drop a true neighbour.
_TOLERANCE = 1e-12

_PROBE_SCHEMA = "query_id bigint, query array<double>, shard bigint, cells array<int>"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, cell bigint, score double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector without nulls."""
    vectors = df.select(col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


class Quantizer:
    """A product quantiser with two codebooks of ``size`` centroids, fitted by k-means to the sample vectors' halves."""

    def __init__(self, sample: np.ndarray, size: int):
        self.size = size
        self._codebooks = [
            _k_means(half, size) for half in np.array_split(sample, 2, axis=1)
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_codes, second_codes = map(
            _nearest_centroids, np.array_split(vectors, 2, axis=1), self._codebooks
        )
        return first_codes * self.size + second_codes

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of the summed distance (negated inner product) of their two centroids.

        Both codebooks are sorted by distance. The heap holds the nearest unvisited pair for each first centroid reached
        so far, so pairs are scored lazily as cells are consumed.
        """
        distances = [
            -codebook @ half
            for codebook, half in zip(self._codebooks, np.array_split(query, 2))
        ]
        first_codes, second_codes = (
            np.argsort(values, kind="stable").tolist() for values in distances
        )
        first_dists, second_dists = (np.sort(values).tolist() for values in distances)
        size = self.size
        frontier = [(first_dists[0] + second_dists[0], 0, 0)]
        while frontier:
            _, row, column = heappop(frontier)
            yield first_codes[row] * size + second_codes[column]
            if column + 1 < size:
                heappush(
                    frontier,
                    (first_dists[row] + second_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < size:
                heappush(frontier, (first_dists[row + 1] + second_dists[0], row + 1, 0))


class MultiIndex:
    """An inverted multi-index over the valid rows of ``vectors``.

    Rows with a null id, and vectors that are null, zero, non-finite, contain a null, or do not have the most common
    dimension, are ignored in both indexing and querying. Rows that share an id are deduplicated, keeping the best
    score. An empty index returns no results.

    Args:
        vectors: The rows to index, with ``vec_id`` and ``embedding`` columns.
        sample_size: The maximum number of vectors, sampled by hash, used to fit the codebooks.
        shard_entries: The approximate number of entries a task holds in memory at a time.
        block_queries: The approximate number of queries a task holds alongside those entries.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        sample_size: int = 20_000,
        shard_entries: int = 16_384,
        block_queries: int = 2048,
    ):
        self._shard_entries = shard_entries
        self._block_queries = block_queries
        valid_df = filter_valid_vectors(vectors)
        length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        self._dimensions, self.n_entries = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_df = self._usable(vectors)
        sample = (
            valid_df.orderBy(xxhash64("vec_id", "embedding"))
            .limit(sample_size)
            .toArrow()
        )
        n_centroids = max(
            1,
            min(
                _MAX_CENTROIDS,
                len(sample),
                round(math.sqrt(self.n_entries / _ENTRIES_PER_CELL)),
            ),
        )
        self._quantizer = Quantizer(
            _to_matrix(sample["embedding"]) if len(sample) else np.ones((1, 1)),
            n_centroids,
        )
        quantizer = WorkerCachedModel(vectors.sparkSession, self._quantizer)

        @arrow_udf("bigint")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantizer.get().cells(_to_matrix(embeddings)))

        self._entries = materialize(
            valid_df.withColumn("cell", assign_cell("embedding"))
        )
        cell_counts = self._entries.groupBy("cell").count().toArrow()
        self._cell_sizes = np.zeros(n_centroids * n_centroids, np.int64)
        self._cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts[
            "count"
        ].to_numpy()
        self._layout = WorkerCachedModel(
            vectors.sparkSession,
            _ShardLayout(self._quantizer, self._cell_sizes, shard_entries),
        )

    def search(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        """Return the top ``k`` of at least ``n_candidates`` entries for each query, excluding the query's own id.

        Setting ``n_candidates`` to ``n_entries`` makes the search exhaustive.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id`` and the inner product as ``score``. Ties go to the smaller id.
        """
        return self._search(self._usable(queries), k, n_candidates).select(
            "query_id", "rank", "vec_id", "score"
        )

    def candidates_for(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        sample_size: int = 256,
    ) -> int:
        """Estimate the ``n_candidates`` a search needs to reach the target recall.

        Up to ``sample_size`` queries, sampled by hash, are searched exhaustively for ground truth. The estimate is the
        number of entries they must scan to reach the cells containing that fraction of their true neighbours.
        """
        sample = materialize(
            self._usable(queries)
            .orderBy(xxhash64("vec_id", "embedding"))
            .limit(sample_size)
        )
        ground_truth = (
            self._search(sample, k, self.n_entries).select("query_id", "cell").toArrow()
        )
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        required_counts = [k + 1]
        for query_id, embedding in sample.collect():
            probe_order = np.fromiter(
                self._quantizer.walk(np.array(embedding, np.float64)), np.int64
            )
            entries_before = lengths_to_offsets(self._cell_sizes[probe_order])[
                np.argsort(probe_order)
            ]
            required_counts.extend(entries_before[cells[query_ids == query_id]] + 1)
        return max(k + 1, int(np.quantile(required_counts, recall, method="higher")))

    def _usable(self, df: DataFrame) -> DataFrame:
        return filter_valid_vectors(df).filter(F.size("embedding") == self._dimensions)

    def _search(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        layout = self._layout

        @arrow_udf("bigint")
        def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(
                layout.get().shards_of_entries(cells.to_numpy(), hashes.to_numpy())
            )

        entries = self._entries.withColumn(
            "shard", assign_shard("cell", xxhash64("vec_id", spark_partition_id()))
        )
        probes = materialize(
            map_slices(
                queries,
                lambda part: layout.get().probes(part, n_candidates),
                _PROBE_SCHEMA,
                _BATCH_ROWS,
            )
        )
        # Replicate each shard once per block of queries that probe it. Unprobed shards are dropped.
        block_counts = materialize(
            probes.groupBy("shard").agg(
                ceil(count("*") / self._block_queries).alias("blocks")
            )
        )
        all_blocks = expr("explode(sequence(0, blocks - 1))")
        query_block = expr("pmod(xxhash64(query_id), blocks)")
        entries = (
            entries.join(block_counts, "shard")
            .withColumn("block", all_blocks)
            .drop("blocks")
        )
        probes = (
            probes.join(block_counts, "shard")
            .withColumn("block", query_block)
            .drop("blocks")
        )
        results = (
            probes.groupBy("shard", "block")
            .cogroup(entries.groupBy("shard", "block"))
            .applyInArrow(lambda block, shard: _rerank(block, shard, k), _RESULT_SCHEMA)
        )
        results = results.repartition("query_id").groupBy("query_id", "vec_id")
        results = results.agg(
            F.max("score").alias("score"), max_by("cell", "score").alias("cell")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return results.withColumn("rank", rank).filter(col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, *, recall: float = 0.97
) -> DataFrame:
    """Index the vectors and run :meth:`MultiIndex.search` with enough candidates to approximate the target recall."""
    index = MultiIndex(vectors)
    return index.search(queries, k, index.candidates_for(queries, k, recall=recall))


class _ShardLayout:
    """Maps cells to the shards that store them."""

    def __init__(
        self, quantizer: Quantizer, cell_sizes: np.ndarray, shard_entries: int
    ):
        self._quantizer = quantizer
        self._cell_sizes = cell_sizes.tolist()
        offsets = lengths_to_offsets(cell_sizes)
        self._first_shard = offsets[:-1] // shard_entries
        self._n_shards = np.maximum(cell_sizes // shard_entries, 1)

    def shards_of_entries(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return self._first_shard[cells] + hashes % self._n_shards[cells]

    def probes(self, queries: pa.RecordBatch, n_candidates: int) -> Columns:
        """Return one row per query and probed shard, listing the cells to probe in that shard."""
        cells_by_query = [
            self._visit(query, n_candidates)
            for query in _to_matrix(queries["embedding"])
        ]
        cells = np.concatenate(cells_by_query)
        n_shards = self._n_shards[cells]
        query_idx = np.repeat(segment_ids(list(map(len, cells_by_query))), n_shards)
        shards = concat_ranges(self._first_shard[cells], n_shards)
        runs = run_offsets(query_idx, shards)
        return {
            "query_id": queries["vec_id"].take(query_idx[runs[:-1]]),
            "query": queries["embedding"].take(query_idx[runs[:-1]]),
            "shard": shards[runs[:-1]],
            "cells": pa.ListArray.from_arrays(runs, np.repeat(cells, n_shards)),
        }

    def _visit(self, query: np.ndarray, n_candidates: int) -> np.ndarray:
        cells = []
        for cell in self._quantizer.walk(query):
            if size := self._cell_sizes[cell]:
                cells.append(cell)
                n_candidates -= size
                if n_candidates <= 0:
                    break
        return np.sort(np.array(cells, np.int64))


def _rerank(probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` entries of a shard for each query, considering only the cells that the query probes."""
    results = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
    if len(probes) and len(shard):
        shard = shard.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
        vectors = _to_matrix(shard["embedding"])
        ids = shard["vec_id"].to_numpy()
        cells = shard["cell"].to_numpy()
        candidates = _limit_duplicates(vectors, ids, k + 1)
        get_top_k = partial(
            _top_k_entries,
            vectors=vectors[candidates],
            ids=ids[candidates],
            cells=cells[candidates],
            k=k,
        )
        results.extend(map(get_top_k, probes.combine_chunks().to_batches(_BATCH_ROWS)))
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "cell", "score"],
    )


def _top_k_entries(
    probes: pa.RecordBatch,
    vectors: np.ndarray,
    ids: np.ndarray,
    cells: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    queries = _to_matrix(probes["query"])
    query_ids = probes["query_id"].to_numpy()
    probe_cells = probes["cells"].flatten().to_numpy()
    order = np.argsort(probe_cells)
    probe_cells, query_rows = (
        probe_cells[order],
        segment_ids(pc.list_value_length(probes["cells"]).to_numpy())[order],
    )
    runs = run_offsets(probe_cells)
    begins, ends = (
        np.searchsorted(cells, probe_cells[runs[:-1]], side).tolist()
        for side in ("left", "right")
    )
    scores = np.full((len(queries), len(ids)), -np.inf)
    for (start, stop), begin, end in zip(pairwise(runs.tolist()), begins, ends):
        scores[query_rows[start:stop], begin:end] = (
            queries[query_rows[start:stop]] @ vectors[begin:end].T
        )
    scores[query_ids[:, None] == ids] = -np.inf

    # Over-fetch, since each duplicate id may occupy one of the top-k slots.
    limit = min(k + len(ids) - len(np.unique(ids)), len(ids))
    tolerance = _TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    thresholds = np.maximum(
        np.partition(scores, -limit, axis=1)[:, -limit] - tolerance,
        np.finfo(np.float64).min,
    )
    query_idx, entry_idx = np.nonzero(scores >= thresholds[:, None])
    exact_scores = np.zeros(len(query_idx))
    for dimension in range(queries.shape[1]):
        exact_scores += queries[query_idx, dimension] * vectors[entry_idx, dimension]
    order = np.lexsort((ids[entry_idx], -exact_scores, query_idx))[
        concat_ranges(0, np.bincount(query_idx)) < limit
    ]
    return (
        query_ids[query_idx[order]],
        ids[entry_idx[order]],
        cells[entry_idx[order]],
        exact_scores[order],
    )


def _limit_duplicates(vectors: np.ndarray, ids: np.ndarray, limit: int) -> np.ndarray:
    """Return the row indices of the ``limit`` smallest ids per distinct vector. Other copies lose every tie-break."""
    vectors = np.ascontiguousarray(vectors)
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").reshape(-1), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    order = order[run_offsets(group_ids[order], ids[order])[:-1]]
    return np.sort(order[concat_ranges(0, np.bincount(group_ids[order])) < limit])


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) / 2 - points @ centroids.T).argmin(axis=1)


def _k_means(points: np.ndarray, size: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first ``size`` points, which are in hash order."""
    centroids = points[:size].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        runs = run_offsets(labels[order])
        centroids[labels[order[runs[:-1]]]] = (
            np.add.reduceat(points[order], runs[:-1]) / np.diff(runs)[:, None]
        )
    return centroids
