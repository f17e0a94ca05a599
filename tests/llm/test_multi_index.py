"""Tests for the inverted multi-index against a brute-force k-NN search."""

import numpy as np

from tests.support import assert_rows_equal, collect_rows, read_table_rows
from tripdock.llm import queries
from tripdock.llm.multi_index import MultiIndex, Quantizer, nearest_neighbours
from tripdock.session import create_local_dataframe

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows: list[tuple], query_ids: list[int], k: int) -> list[tuple]:
    vectors, neighbours = dict(rows), []
    for query_id in query_ids:
        scores = {
            vec_id: float(np.dot(vectors[query_id], vector))
            for vec_id, vector in rows
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


def test_visits_each_cell_once_in_order_of_summed_distance():
    centroids = np.random.default_rng(0).normal(size=(9, 5))
    query = np.array([1.0, -2.0, 0.5, 3.0, 1.0])
    scores = np.add.outer(
        centroids[:, :3] @ query[:3], centroids[:, 3:] @ query[3:]
    ).ravel()
    assert list(Quantizer(centroids, 9).walk(query)) == np.argsort(-scores).tolist()


def test_exhaustive_search_is_exact_with_ties_skewed_cells_and_invalid_rows(spark):
    rows = list(
        enumerate(np.random.default_rng(0).choice([-3.0, -1.0, 2.0], (100, 5)).tolist())
    )
    rows += [(vec_id, [2.0] * 5) for vec_id in range(-60, 0)] + rows[:20] * 3
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 1.0, 1.0, 1.0],
        [np.nan] * 5,
        [np.inf, 1.0, 1.0, 1.0, 1.0],
        [9.0] * 4,
    ]
    vectors_df = create_local_dataframe(
        spark,
        [*rows, *enumerate(invalid_vectors, 100), (None, [9.0] * 5)],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "0 AS cell", "0 AS score", "0 AS rank")
    index = MultiIndex(vectors_df, shard_entries=16, block_queries=40)
    result_df = index.search(vectors_df.filter("vec_id % 3 = 0"), 7, index.n_entries)
    assert_rows_equal(result_df, brute_force_knn(rows, range(-60, 100, 3), 7))


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    for rows in ([(1, [1.0]), (2, [-2.0]), (3, [4.0])], []):
        vectors_df = create_local_dataframe(spark, rows, VECTOR_SCHEMA)
        assert_rows_equal(
            nearest_neighbours(vectors_df, vectors_df, 20),
            brute_force_knn(rows, [row[0] for row in rows], 20),
        )


def test_query_recall_is_at_least_90_percent(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    expected = {
        (row[0], row[2])
        for row in brute_force_knn(
            rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
        )
    }
    actual = {
        (row["query_id"], row["vec_id"])
        for row in collect_rows(queries.vector_search(spark, sample_dir))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
