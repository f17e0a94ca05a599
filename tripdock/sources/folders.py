"""Read folder listings and text file contents as DataFrames.

Spark's file sources skip subfolders, empty files and names that start with a dot or an underscore. These functions
list and read directly on the executors instead, so every entry is included.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    try_validate_utf8,
)

from tripdock.operators.partitions import repartition_across_cores
from tripdock.storage import Folder

_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 32 << 20


def list_entries(root: str, folders: DataFrame) -> DataFrame:
    """List each ``folder`` under ``root`` non-recursively; an empty string refers to ``root`` itself.

    The columns are ``entry_path``, ``folder``, ``name`` and ``is_file``, which is true for regular files only.
    """
    storage = Folder(folders.sparkSession, root)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                for entries in batched(storage.entries(folder), _BATCH_ENTRIES):
                    names, is_file_flags = zip(*entries, strict=True)
                    yield pa.record_batch(
                        {
                            "folder": [folder] * len(names),
                            "name": names,
                            "is_file": is_file_flags,
                        }
                    )

    entries_df = repartition_across_cores(
        folders.select("folder"), "folder"
    ).mapInArrow(list_partition, "folder string, name string, is_file boolean")
    entry_path = concat_ws("/", nullif("folder", lit("")), "name")
    return entries_df.select(
        entry_path.alias("entry_path"), "folder", "name", "is_file"
    )


def filter_entries(
    entries: DataFrame, exclude: Sequence[str] = (), *, files_only: bool = False
) -> DataFrame:
    """Drop entries whose name exactly matches one in ``exclude``. With ``files_only``, keep only regular files."""
    filtered = entries.filter(~col("name").isin(*exclude))
    return filtered.filter("is_file") if files_only else filtered


def read_texts(root: str, entries: DataFrame) -> DataFrame:
    """Add each file's full text as ``content``, normalizing CRLF and CR to LF.

    ``content`` is null for folders and for files that aren't valid UTF-8. Such files are flagged as ``undecodable``.
    """
    storage = Folder(entries.sparkSession, root)

    def read_bytes(path: str) -> bytes:
        with storage.open(path) as file:
            return file.read()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, buffered_bytes, contents = 0, 0, []
            for end, entry in enumerate(
                batch.select(["entry_path", "is_file"]).to_pylist(), 1
            ):
                contents.append(
                    read_bytes(entry["entry_path"]) if entry["is_file"] else None
                )
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                    yield batch[start:end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    start, buffered_bytes, contents = end, 0, []

    # Each folder is listed by a single task, so repartition to read its files in parallel.
    files = repartition_across_cores(entries, "entry_path").mapInArrow(
        read_partition, f"{entries.schema.toDDL()}, content binary"
    )
    decoded = files.withColumn("content", _decode_text(col("content")))
    return decoded.withColumn("undecodable", col("is_file") & col("content").isNull())


def list_folder_texts(
    root: str, folders: DataFrame, exclude: Sequence[str] = ()
) -> DataFrame:
    """List folders under ``root`` and read their files, skipping entries named in ``exclude``."""
    return read_texts(root, filter_entries(list_entries(root, folders), exclude))


def _decode_text(content: Column) -> Column:
    return regexp_replace(try_validate_utf8(content.cast("string")), r"\r\n?", "\n")
