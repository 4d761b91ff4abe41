"""Distributed file listing, so that no single machine holds the full list of files.

Spark's built-in listing collects that list on the driver and skips names that start with a dot or an underscore.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from twinledger.operators.python_tasks import map_rows
from twinledger.sinks.workspace import ScratchTable, qualify_path
from twinledger.sources.storage import scan_folder, open_storage

# Each task starts with about this many folders and scans up to as many subfolders before deferring the rest to the
# next iteration. A small tree therefore needs only one job, regardless of depth.
FOLDERS_PER_TASK = 256

_LISTING_SCHEMA = (
    "tree int, root string, below string, size long"  # size is null for folders
)


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Recursively list all files under the given roots into a scratch table.

    Each row has the root's index (``tree``), the relative path with a leading slash (``below``), the ``uri`` and the
    ``size``. A root that is a file is listed with an empty relative path. A task holds at most one folder's files at a
    time. See `scan_folder` for how symlinks and non-UTF-8 names are handled.
    """
    root_data = {
        "tree": range(len(roots)),
        "root": [qualify_path(spark, root) for root in roots],
        "below": [""] * len(roots),
    }
    schema = pa.schema({"tree": pa.int32(), "root": pa.string(), "below": pa.string()})
    folders = spark.createDataFrame(pa.table(root_data, schema))
    pending_count = len(roots)
    listing_table = ScratchTable(spark)
    walk = partial(_walk, further=FOLDERS_PER_TASK)
    while True:
        num_tasks = max(
            min(pending_count, spark.sparkContext.defaultParallelism),
            pending_count // FOLDERS_PER_TASK + 1,
        )
        entries_df = listing_table.append(
            map_rows(folders.repartition(num_tasks), walk, _LISTING_SCHEMA)
        )
        folders = entries_df.filter("size is null").drop("size")
        if not (pending_count := folders.count()):
            files_df = listing_table.read(entries_df.schema).filter("size is not null")
            return files_df.selectExpr("tree", "below", "root || below as uri", "size")


def _walk(folders: Iterator[tuple], further: int) -> Iterator[tuple]:
    """Yield the files in ``folders`` and in up to ``further`` subfolders, plus any subfolders left unscanned."""
    queue = deque(folders)
    open_cached = cache(open_storage)
    while queue:
        root_index, root, relative_path = queue.popleft()
        filesystem, root_path = open_cached(root)
        if (
            not relative_path
            and (file_info := filesystem.get_file_info(root_path)).is_file
        ):
            yield root_index, root, relative_path, file_info.size
            continue
        for name, size in scan_folder(filesystem, root_path + relative_path):
            child = root_index, root, f"{relative_path}/{name}"
            if size is None and further:
                queue.append(child)
                further -= 1
            else:
                yield *child, size
