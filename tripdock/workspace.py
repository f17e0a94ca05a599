"""Checkpoint and stage intermediate results in shared storage so that they survive executor loss."""

import json
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdock.storage import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if folder is None and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tripdock-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a new scratch folder under the shared folder."""
    return ScratchFolder(spark, get_shared_folder(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` once and truncate their lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregates(
    rows: DataFrame, within: ScratchFolder | None = None, **aggregate_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return them with the values of the given SQL aggregates, computing the rows only once.

    If ``within`` is given, the rows are staged in that scratch folder and deleted along with it.
    """
    aggregates = [F.expr(expr).alias(name) for name, expr in aggregate_exprs.items()]
    if within:
        materialized = stage_as_parquet(
            rows, ScratchFolder(rows.sparkSession, within.location, "stage")
        )
        return materialized, materialized.agg(*aggregates).first().asDict()
    observed = rows.observe("totals", *aggregates)
    materialized = materialize(observed)
    # In Spark 4.1 an Observation object leaves the session unserializable, which breaks MLlib models afterwards.
    metrics = observed._jdf.queryExecution().observedMetrics().apply("totals")
    return materialized, json.loads(metrics.json())


def stage_as_parquet(rows: DataFrame, folder: ScratchFolder | None = None) -> DataFrame:
    """Like :func:`materialize`, but writes Parquet, which suits large datasets that benefit from column pruning."""
    spark = rows.sparkSession
    folder = folder or create_scratch_folder(spark, "stage")
    rows.write.parquet(folder.location)
    return spark.read.schema(rows.schema).parquet(folder.location)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`stage_as_parquet` wrapper whose output is deleted when the ``with`` block exits."""
    with create_scratch_folder(spark, "stages") as parent:
        yield lambda rows: stage_as_parquet(
            rows, ScratchFolder(spark, parent.location, "stage")
        )
