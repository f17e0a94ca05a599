"""Algorithms on directed edge lists with bigint ``source`` and ``target`` columns and a positive ``weight``.

A graph aggregated from trips has at most one edge per zone pair, so only the aggregation scales with the number of
trips. The algorithms check the edge count against a limit and then iterate on NumPy arrays, which avoids dozens of
distributed stages.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Enough for a complete graph of 2,000 zones, which takes about 100 MB as arrays.
MAX_EDGES = 4_000_000

# Far larger than any path cost, but small enough that adding a weight doesn't overflow.
_UNREACHABLE_DISTANCE = 1 << 62


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    The random walk teleports to a random node with probability ``1 - damping``, and always from a dangling node.
    Iteration stops once the L1 change in scores is below ``tolerance``. ``edges`` should be materialized.
    """
    # Each iteration shrinks the change by at least the damping factor, so this bound guarantees convergence.
    max_iterations = math.ceil(math.log(tolerance / 2) / math.log(damping))
    nodes, source, target, weight = _collect_edge_arrays(edges)
    num_nodes = max(len(nodes), 1)
    transition_probs = weight / np.bincount(source, weight, num_nodes)[source]
    scores = np.full(len(nodes), 1 / num_nodes)
    for _ in range(max_iterations):
        contributions = damping * np.bincount(
            target, scores[source] * transition_probs, len(nodes)
        )
        scores, previous_scores = (
            contributions + (1 - contributions.sum()) / num_nodes,
            scores,
        )
        if np.abs(scores - previous_scores).sum() < tolerance:
            break
    return edges.sparkSession.createDataFrame(
        pa.table({"node": nodes, "score": scores})
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``source`` to every other reachable ``target``.

    ``legs`` is the fewest edges on any path with that cost. Weights must be integers. The graph is broadcast, and each
    task searches from a subset of the nodes. ``edges`` should be materialized.
    """
    spark = edges.sparkSession
    broadcast_graph = spark.sparkContext.broadcast(_collect_edge_arrays(edges))

    def compute_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, source, target, weight = broadcast_graph.value
        for batch in batches:
            for start in batch["id"].to_pylist():
                cost = _single_source_distances(
                    len(nodes), start, source, target, weight
                )
                on_shortest_path = cost[source] + weight == cost[target]
                legs = _single_source_distances(
                    len(nodes),
                    start,
                    source[on_shortest_path],
                    target[on_shortest_path],
                    1,
                )
                reachable = (cost > 0) & (cost < _UNREACHABLE_DISTANCE)
                columns = {
                    "target": nodes[reachable],
                    "cost": cost[reachable],
                    "legs": legs[reachable],
                }
                yield pa.record_batch(
                    {"source": np.full(reachable.sum(), nodes[start]), **columns}
                )

    start_nodes = spark.range(len(broadcast_graph.value[0]))
    return start_nodes.mapInArrow(
        compute_paths, "source bigint, target bigint, cost bigint, legs bigint"
    )


def _single_source_distances(
    num_nodes: int,
    start: int,
    source: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray | int,
) -> np.ndarray:
    distance = np.full(num_nodes, _UNREACHABLE_DISTANCE)
    distance[start] = 0
    while (
        is_shorter := (candidate := distance[source] + weight) < distance[target]
    ).any():
        np.minimum.at(distance, target[is_shorter], candidate[is_shorter])
    return distance


def _collect_edge_arrays(
    edges: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Collect the graph to the driver as arrays of node IDs, source indexes, target indexes and edge weights."""
    if (num_edges := edges.count()) > MAX_EDGES:
        raise ValueError(
            f"A graph of zones can't have {num_edges} edges; the limit is {MAX_EDGES}"
        )
    source, target, weight = (
        values.to_numpy()
        for values in edges.select("source", "target", "weight").toArrow()
    )
    nodes, endpoint_indexes = np.unique(
        np.concatenate([source, target]), return_inverse=True
    )
    return nodes, *np.split(endpoint_indexes, 2), weight
