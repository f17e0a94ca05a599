"""Write a DataFrame of lines to text files with caller-specified paths, directly from the executors."""

import gzip
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tripdock.storage import Folder

# Each part of at most 2**18 lines is compressed as a separate gzip member, so large files compress in parallel.
_PART_BITS = 18


def write_line_files(
    lines: DataFrame, folder: Folder, *, compress: bool = True
) -> None:
    """Write one file per ``file_path``, with each ``line`` ordered by ``line_id``, gzipped if ``compress`` is set.

    Sorting and compression are distributed across all tasks; a single task then streams each file's parts to storage.
    A retried task overwrites its files.
    """
    partition_keys = ["file_path", "piece"]

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["file_path"]
            part_ids = batch["piece"]
            texts = batch["text"].cast(pa.large_binary())
            is_boundary = pc.or_(
                pc.not_equal(paths[1:], paths[:-1]),
                pc.not_equal(part_ids[1:], part_ids[:-1]),
            )
            offsets = [
                0,
                *(
                    boundary + 1
                    for boundary in pc.indices_nonzero(is_boundary).to_pylist()
                ),
            ]
            line_groups = pa.LargeListArray.from_arrays([*offsets, len(texts)], texts)
            contents = pc.binary_join(
                line_groups, pa.scalar(b"", texts.type)
            ).to_pylist()
            payloads = (
                [gzip.compress(content, 1) for content in contents]
                if compress
                else contents
            )
            yield batch.select(["file_path", "line_id"]).take(offsets).append_column(
                "content", pa.array(payloads)
            )

    def write_files(rows: Iterator[dict]) -> None:
        for path, parts in groupby(rows, itemgetter("file_path")):
            folder.write(path, (part["content"] for part in parts))

    parts_df = (
        lines.selectExpr(
            "file_path",
            "line_id",
            f"line_id >> {_PART_BITS} AS piece",
            r"concat(line, '\n') AS text",
        )
        .repartition(*partition_keys)
        .sortWithinPartitions(xxhash64(*partition_keys), "file_path", "line_id")
        .mapInArrow(encode_parts, "file_path string, line_id bigint, content binary")
    )
    write_partitions(
        parts_df.repartition("file_path").sortWithinPartitions("file_path", "line_id"),
        write_files,
    )


def write_partitions(df: DataFrame, write_fn: Callable[[Iterator[dict]], None]) -> None:
    """Call ``write_fn`` on the executors, once per partition, with an iterator over that partition's rows."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_fn(row for batch in batches for row in batch.to_pylist())
        yield from ()

    df.mapInArrow(write_batches, "nothing int").collect()
