"""Shared pieces: words and word windows of raw text, and tables written between steps.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  ``bytes.split()`` cuts at exactly these six bytes, so
texts stay UTF-8 bytes from Arrow to the hash functions.
"""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import new_run_folder
from ridelake.sources.tables import file_system

#: Odd multiplier of the polynomial that combines word hashes into window hashes.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, whatever
    executors are lost meanwhile.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder in the cluster's shared folder, for files that are needed only inside the block."""
    path = new_run_folder(spark, name)
    try:
        yield path
    finally:
        fs, folder = file_system(spark, path)
        fs.delete(folder, True)


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside the block, each query's shuffle files go when it ends; else they stay until garbage collection."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Inside the block, Python gets rows in batches of about ``most_bytes``, which bounds what a task holds at once."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, "64m")
    spark.conf.set(name, str(most_bytes))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def release_memory() -> None:
    """Return freed memory to the system.

    Python workers wait for their next task beside the executor's own work.  What they freed
    stays with them otherwise, which can be several times what they use.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def releasing(
    step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``step``, a function for ``mapInArrow``, with freed memory returned when its task ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return run


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of an Arrow string column; null becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    blank = np.concatenate([[True], _BLANK[np.frombuffer(data, np.uint8)], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``data``, equal for equal bytes wherever they stand.

    A span's polynomial is the difference of two running sums, taken back to a common
    power of the multiplier, so the cost per byte is a few array operations.
    """
    n = len(data)
    powers = np.full(n + 1, MULTIPLIER)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.multiply(np.frombuffer(data, np.uint8)[::-1].astype(np.uint64), powers[:n], out=sums[1:])
    sums[1:] = sums[:0:-1]
    np.cumsum(sums, out=sums)
    values = (sums[ends] - sums[starts]) * powers[ends]
    return mixed(values * np.uint64(pow(int(MULTIPLIER), -n, 1 << 64)))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the upper and lower half."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive hashes (empty when there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= MULTIPLIER
        out += hashes[i : i + n]
    return mixed(out)


def text_slices(column: pa.Array, most: int) -> Iterator[tuple[int, list[str]]]:
    """A string column in slices of about ``most`` bytes: first row and texts of each; null becomes empty."""
    start, size = 0, 0
    for i, length in enumerate(pc.binary_length(column).to_pylist()):
        size += length or 0
        if size >= most or i + 1 == len(column):
            yield start, [text or "" for text in column.slice(start, i + 1 - start).to_pylist()]
            start, size = i + 1, 0


def small(table: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``most_rows`` rows; else joins shuffle."""
    return F.broadcast(table) if table.count() <= most_rows else table


def with_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Deal documents into blocks of about ``block_bytes`` of text: (block, row).

    All rows with one doc_id land in one block.  ``row`` holds the input's
    columns as a struct, so their names cannot clash with anything.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    return docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), F.struct(*docs.columns).alias("row")
    )
