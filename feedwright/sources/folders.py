"""Distributed directory listing that avoids holding per-file metadata on the driver."""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.scratch import stage_with_metrics

_FOLDERS_PER_TASK = 2_000
_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 4 << 10
_BATCH_ENTRIES = 10_000
_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})


def is_listable_directory(root: str) -> bool:
    """Return whether ``root`` is a directory URI that PyArrow can open, as required for distributed listing."""
    try:
        filesystem, base_path = fs.FileSystem.from_uri(root)
        return filesystem.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def list_files_recursive(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Return the relative ``path`` of each file ending in ``suffix``, with the partition count scaled to read cost.

    Traverses ``root`` breadth-first, one pass per level. Like Spark's readers, skips hidden entries and empty files.
    """
    cores = spark.sparkContext.defaultParallelism
    is_dir = F.col("size").isNull()
    metric_exprs = {
        "folders": F.count_if(is_dir),
        "bytes": F.sum(F.col("size") + _FILE_OPEN_COST_BYTES),
    }
    dirs_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    num_pending_dirs = 1
    level_dfs, total_bytes = [], 0
    while num_pending_dirs:
        num_partitions = max(
            min(cores, num_pending_dirs),
            math.ceil(num_pending_dirs / _FOLDERS_PER_TASK),
        )
        listing_df = dirs_df.repartition(num_partitions).mapInArrow(
            partial(_list_batches, root, suffix), "path string, size bigint"
        )
        entries_df, metrics = stage_with_metrics(
            listing_df, "folder-entries", **metric_exprs
        )
        level_dfs.append(entries_df.filter(~is_dir).select("path"))
        dirs_df = entries_df.filter(is_dir)
        num_pending_dirs = metrics["folders"]
        total_bytes += metrics["bytes"] or 0
    return reduce(lambda acc, df: acc.union(df), level_dfs).repartition(
        max(cores, math.ceil(total_bytes / _BYTES_PER_TASK)), "path"
    )


def _list_batches(
    root: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)
    directories = (
        directory for batch in batches for directory in batch["path"].to_pylist()
    )
    entries = (
        entry
        for directory in directories
        for entry in _list_directory(filesystem, base_path, directory, suffix)
    )
    for chunk in batched(entries, _BATCH_ENTRIES):
        yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_SCHEMA)


def _list_directory(
    filesystem: fs.FileSystem, base_path: str, directory: str, suffix: str
) -> Iterator[dict]:
    """Yield a directory's matching files and its subdirectories. Subdirectories have a trailing slash and no size."""
    for entry in filesystem.get_file_info(fs.FileSelector(f"{base_path}/{directory}")):
        name = entry.base_name
        if (
            name.startswith(".")
            or (name.startswith("_") and "=" not in name)
            or name.endswith("._COPYING_")
        ):
            continue
        if entry.type == fs.FileType.Directory:
            yield {"path": f"{directory}{name}/"}
        elif name.endswith(suffix) and entry.size:
            yield {"path": directory + name, "size": entry.size}
