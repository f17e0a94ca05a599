"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tripdock.workspace import materialize

_ROOTS_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` of the materialized bigint edges ``(a, b)`` with the lowest node ID in its ``component``.

    Tasks contract chunks of ``edges_per_task`` edges with union-find. Nodes that appear in multiple chunks link their
    roots, and these links form a much smaller graph for the next pass, until it fits in one chunk. Edges are
    range-partitioned by node ID, so even long chains need few passes if adjacent nodes have nearby IDs.
    """
    contract = partial(_contract_edges, run_length=edges_per_task)
    edges = edges.select("a", "b")
    pass_labels = []
    while edges.count() > edges_per_task:
        # Use a total ordering so that a retried task produces the same chunks as the failed attempt.
        roots = edges.orderBy("a", "b").mapInArrow(contract, _ROOTS_SCHEMA)
        labelled = materialize(
            roots.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        pass_labels.append(labelled.select("node", "component").distinct())
        edges = (
            labelled.filter("root != component")
            .selectExpr("root AS a", "component AS b")
            .distinct()
        )

    labels = materialize(edges.repartition(1).mapInArrow(contract, _ROOTS_SCHEMA)).toDF(
        "node", "component"
    )
    for previous_labels in reversed(pass_labels):
        joined = previous_labels.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(labels) if pass_labels else labels


def _contract_edges(
    batches: Iterator[pa.RecordBatch], run_length: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= run_length:
            yield _union_find(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _union_find(pa.concat_batches(buffer))


def _union_find(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link each edge's larger root to its smaller one and compress paths, until every edge's endpoints share a root."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
