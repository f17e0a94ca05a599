"""Helpers for running vectorized text processing in Spark's Python workers with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tripdock.llm.ragged import run_offsets

Columns = Mapping[str, Any]

# Intermediate arrays are tens of times larger than the input text, so this keeps them close to CPU cache size.
SLICE_BYTES = 1 << 20

# Operations that run once per distinct word benefit from larger slices.
VOCABULARY_SLICE_BYTES = 2 << 20

_VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row, limiting each slice's string and binary data to ``slice_bytes`` plus at most one row."""
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, stop in pairwise(run_offsets(np.cumsum(row_sizes) // slice_bytes)):
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice from :func:`slice_batches`. It must return the columns of ``schema`` by name."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(func(batch)).select(arrow_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


class WorkerCachedModel:
    """A fixed-size model that each Python worker deserializes once and reuses, with its caches, across tasks."""

    def __init__(self, spark: SparkSession, model: Any):
        # Use cloudpickle: broadcasts pickle classes by reference, and executors may not have this package installed.
        self._slot = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get(self) -> Any:
        """Return this worker's copy of the model, deserializing it on first use."""
        cache = self._slot.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["pickled"])
        return cache["model"]
