"""Distributed file listing. Folders are listed on the executors, and the paths are kept in a DataFrame."""

import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripdock.operators.partitions import repartition_across_cores
from tripdock.storage import Folder, ScratchFolder
from tripdock.workspace import materialize_with_aggregates

FILE_LISTING_SCHEMA = "file_path string, size bigint"

_BATCH_FILES = 10_000


class Listing:
    """A set of files in a folder, materialized and aggregated in a single pass.

    Args:
        folder: The folder containing the files.
        files: Each file's ``file_path`` relative to that folder, and its ``size`` in bytes.
        within: A scratch folder whose cleanup also removes the listing and the validation results of its scans.
        aggregates: Additional named SQL aggregates to compute over the files.

    Attributes:
        totals: The aggregate results, plus the total size (``bytes``) and the maximum file size (``largest``).
    """

    def __init__(
        self,
        folder: Folder,
        files: DataFrame,
        within: ScratchFolder | None = None,
        **aggregates: str,
    ):
        self.folder = folder
        self.within = within
        self._wanted = aggregates
        size_aggs = {
            "bytes": "zeroifnull(sum(size))",
            "largest": "zeroifnull(max(size))",
        }
        self.files, self.totals = materialize_with_aggregates(
            files.select("file_path", "size"), within, **size_aggs, **aggregates
        )

    def only(self, paths: DataFrame) -> "Listing":
        """Return a listing filtered to the files whose ``file_path`` is in ``paths``."""
        return Listing(
            self.folder,
            self.files.join(paths, "file_path", "left_semi"),
            self.within,
            **self._wanted,
        )


def subfolders(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the names of a folder's immediate subfolders in the ``file_path`` column."""
    return _list_in_parallel(
        spark.sql("SELECT ''"),
        lambda _: ((name, 0) for name, is_file in folder.entries("") if not is_file),
    )


def list_files(
    folder: Folder, parents: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """List the files directly in each subfolder named in the first column of ``parents``; an empty name is the root.

    If ``names`` is given, only those files are looked up, without listing any folders.
    """

    def find_files(parent: str) -> Iterator[tuple[str, int]]:
        candidate_names = names
        if candidate_names is None:
            candidate_names = (
                (name for name, _ in folder.entries(parent))
                if folder.has(parent)
                else ()
            )
        return folder.sizes(posixpath.join(parent, name) for name in candidate_names)

    return _list_in_parallel(
        repartition_across_cores(parents, parents.columns[0]), find_files
    )


def list_files_recursive(spark: SparkSession, folder: Folder) -> DataFrame:
    """List all files in a folder recursively. Each top-level subfolder is traversed by a single task."""

    def walk(parent: str) -> Iterable[tuple[str, int]]:
        if parent:
            return folder.file_sizes(parent).items()
        return folder.sizes(name for name, is_file in folder.entries("") if is_file)

    parents = (
        subfolders(spark, folder).select("file_path").union(spark.sql("SELECT ''"))
    )
    return _list_in_parallel(repartition_across_cores(parents, "file_path"), walk)


def _list_in_parallel(
    parents: DataFrame, list_fn: Callable[[str], Iterable[tuple[str, int]]]
) -> DataFrame:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for parent in batch[0].to_pylist()
            for file in list_fn(parent)
        )
        for file_batch in batched(files, _BATCH_FILES):
            yield pa.record_batch(
                list(map(pa.array, zip(*file_batch))), ["file_path", "size"]
            )

    return parents.mapInArrow(list_partition, FILE_LISTING_SCHEMA)
