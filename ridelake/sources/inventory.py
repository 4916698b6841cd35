"""Recursive listing of storage roots as a DataFrame (path, size, last_modified).

The driver lists only the top levels under each root, enough to split it into
subtrees; the subtrees are then walked in parallel by Spark tasks, so the
object list is produced on the executors and never passes through the driver.
Every regular file is listed, including empty files and names starting with
``_`` or ``.`` that Spark's own file sources skip. File contents are never
read.

Roots are folders of a file system mounted on every executor (``file:`` or
plain paths), such as a shared volume, or object stores such as ``s3a://``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from ridelake.session import ship_package

INVENTORY_SCHEMA = "path string, size bigint, last_modified timestamp"


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def _walk(seeds: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in seeds:
        paths, sizes, times = [], [], []
        for root, rel in zip(batch["root"], batch["rel"]):
            stack = [rel]
            while stack:
                current = stack.pop()
                full = os.path.join(root, current) if current else root
                try:
                    entries = list(os.scandir(full))
                except NotADirectoryError:
                    entries = None
                if entries is None:
                    st = os.stat(full)
                    paths.append(current)
                    sizes.append(st.st_size)
                    times.append(st.st_mtime_ns)
                    continue
                for e in entries:
                    name = f"{current}/{e.name}" if current else e.name
                    if e.is_dir(follow_symlinks=False):
                        stack.append(name)
                    elif e.is_file(follow_symlinks=False):
                        st = e.stat(follow_symlinks=False)
                        paths.append(name)
                        sizes.append(st.st_size)
                        times.append(st.st_mtime_ns)
        stamps = pd.to_datetime(pd.Series(times, dtype="int64") // 1000 * 1000, unit="ns", utc=True)
        yield pd.DataFrame({"path": paths, "size": pd.Series(sizes, dtype="int64"), "last_modified": stamps})


def _seeds(roots: list[str], target: int, max_depth: int) -> list[tuple[str, str]]:
    """Split the roots into subtrees to walk, listing a few levels on the driver.

    Expands breadth-first until there are at least ``target`` subtrees or
    ``max_depth`` levels are listed, so one large folder is not left to a
    single task while the driver lists only the top of the tree.
    """
    frontier = []
    for root in roots:
        base = _local(root).rstrip("/")
        frontier.extend((base, entry.name) for entry in os.scandir(base))
    for _ in range(max_depth - 1):
        dirs = [
            (b, r)
            for b, r in frontier
            if os.path.isdir(os.path.join(b, r)) and not os.path.islink(os.path.join(b, r))
        ]
        if len(frontier) >= target or not dirs:
            break
        nxt = [(b, r) for b, r in frontier if (b, r) not in set(dirs)]
        for base, rel in dirs:
            nxt.extend((base, f"{rel}/{e.name}") for e in os.scandir(os.path.join(base, rel)))
        frontier = nxt
    return frontier


def _is_local(root: str) -> bool:
    return "://" not in root or root.startswith("file:")


def _store_folder(fs: pafs.FileSystem, folder: str) -> list[pafs.FileInfo]:
    return fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))


def _walk_store(seeds: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All files below the given prefixes; one folder's entries are held at a time."""
    for batch in seeds:
        for root, prefix in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            fs, base = pafs.FileSystem.from_uri(root)
            waiting = [prefix]
            while waiting:
                entries = _store_folder(fs, waiting.pop())
                waiting += [e.path for e in entries if e.type == pafs.FileType.Directory]
                yield _listed([e for e in entries if e.type == pafs.FileType.File], base)


def _listed(files: list[pafs.FileInfo], base: str) -> pa.RecordBatch:
    start = len(base.rstrip("/")) + 1
    times = pa.array([file.mtime_ns // 1000 for file in files], pa.int64()).cast(pa.timestamp("us", "UTC"))
    return pa.RecordBatch.from_arrays(
        [pa.array([file.path[start:] for file in files], pa.string()), pa.array([file.size for file in files], pa.int64()), times],
        ["path", "size", "last_modified"],
    )


def object_store_inventory(spark: SparkSession, root: str, prefixes: int = 1000) -> DataFrame:
    """Every file under an object-store root, empty and hidden ones included.

    The driver lists folders from the top, level by level, until it has ``prefixes`` of them
    (or no more); Spark tasks list what lies below.  Stores are read by Arrow's file systems
    (``s3:``, ``gs:``, ``hdfs:`` and others), which find credentials where the provider's own
    tools do.
    """
    ship_package(spark)
    root = root.replace("s3a://", "s3://", 1)
    fs, base = pafs.FileSystem.from_uri(root)
    top: list[pafs.FileInfo] = []
    folders = [base]
    while folders and len(folders) < prefixes:
        entries = [entry for folder in folders for entry in _store_folder(fs, folder)]
        top += [entry for entry in entries if entry.type == pafs.FileType.File]
        folders = [entry.path for entry in entries if entry.type == pafs.FileType.Directory]
    found = spark.createDataFrame(pa.Table.from_batches([_listed(top, base)])).select("path", "size", "last_modified")
    if folders:
        seeds = spark.createDataFrame([(root, folder) for folder in folders], "root string, prefix string")
        found = found.union(seeds.repartition(len(folders)).mapInArrow(_walk_store, INVENTORY_SCHEMA))
    return found


def file_inventory(spark: SparkSession, roots: list[str], tasks: int | None = None, max_depth: int = 3) -> DataFrame:
    """Every regular file under the roots, at any depth, with paths relative to its root."""
    remote = [r for r in roots if not _is_local(r)]
    roots = [r for r in roots if _is_local(r)]
    parts = [object_store_inventory(spark, r) for r in remote]
    if not roots:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    ship_package(spark)
    target = spark.sparkContext.defaultParallelism * 4
    seeds = _seeds(roots, target, max_depth)
    n = tasks or max(1, min(len(seeds), target))
    frame = spark.createDataFrame(seeds, "root string, rel string")
    out = frame.repartition(n).mapInPandas(_walk, INVENTORY_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out
