"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Finding the nearest entry is cheap because most of it is remembered.  Space is cut into coarse
grid cells.  For a cell seen for the first time, the smallest and largest distance from the
cell's box to every entry tell which entries can be nearest to any point inside; the others are
dominated.  Later points of the cell are compared with the remaining entries only, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import small, written
from ridelake.session import ship_package

#: Components are whole multiples of 1 / _SCALE.
_SCALE = 4096

#: Cells remembered per codebook; when full, the memory starts afresh.
_MOST_CELLS = 1 << 18

Codebooks = list[np.ndarray]


@dataclass
class NearestEntries:
    """Exact nearest-entry search in one codebook, with a memory of grid cells.

    ``entries`` is a matrix of whole numbers, one row per entry (64 at most), and a cell has
    sides of ``2 ** shift``.
    """

    entries: np.ndarray
    shift: int = 10
    #: Hashes of known cells in order, their coordinates, and one bit per entry that can be nearest.
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    cells: np.ndarray | None = None
    open: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """One bit per entry that no other entry beats everywhere in the cell's box."""
        low = (cells << self.shift)[:, None, :]
        high = low + (1 << self.shift) - 1
        below, above = low - self.entries, self.entries - high
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(high - self.entries, self.entries - low) ** 2).sum(axis=2)
        possible = nearest <= farthest.min(axis=1, keepdims=True)
        return (possible.astype(np.uint64) << np.arange(len(self.entries), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def _candidates(self, points: np.ndarray) -> np.ndarray:
        """One bit per entry that each point has to be compared with."""
        cells = points >> self.shift
        factors = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, cells.shape[1] + 1, dtype=np.uint64)
        hashes = (cells.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)
        keys, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            if self.cells is None or len(self.keys) + new.sum() > _MOST_CELLS:
                self.keys, self.open, self.cells = self.keys[:0], self.open[:0], cells[:0]
                new[:] = True
            fresh = cells[first[new]]
            self.keys = np.append(self.keys, keys[new])
            order = np.argsort(self.keys)
            self.keys = self.keys[order]
            self.open = np.append(self.open, self._undominated(fresh))[order]
            self.cells = np.append(self.cells, fresh, axis=0)[order]
        at = np.searchsorted(self.keys, keys)[where]
        # Another cell with the same hash says nothing: compare with every entry then.
        same = (self.cells[at] == cells).all(axis=1)
        return np.where(same, self.open[at], np.uint64((1 << len(self.entries)) - 1))

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry (the first among equals) and the squared distance."""
        candidates = self._candidates(points)
        best = np.zeros(len(points), np.int64)
        least = np.full(len(points), np.iinfo(np.int64).max)
        for i, entry in enumerate(self.entries):
            rows = np.flatnonzero(candidates >> np.uint64(i) & np.uint64(1))
            distances = ((points[rows] - entry) ** 2).sum(axis=1)
            closer = distances < least[rows]
            least[rows[closer]], best[rows[closer]] = distances[closer], i
        return best, least


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with usable vectors; components as whole numbers, rounded down."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
        owner = np.repeat(np.arange(len(lengths)), lengths)
        usable = (np.bincount(owner, ~np.isfinite(values), len(lengths)) == 0) & (lengths > 0)
        dims = int(lengths.max(initial=1))
        # Beyond this size squared distances would leave 64 bits.
        most = isqrt(2**62 // dims) // 2
        whole = np.clip(np.floor(values[usable[owner]] * _SCALE), -most, most).astype(np.int64)
        offsets = np.append(0, np.cumsum(lengths[usable]))
        kept = batch.filter(pa.array(usable))
        yield pa.RecordBatch.from_arrays(
            [kept.column("vec_id"), kept.column("label"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), whole)],
            ["vec_id", "label", "vector"],
        )


def _parts(vectors: pa.ListArray, books: Codebooks) -> list[np.ndarray]:
    """The vectors of a batch, cut into one matrix per codebook."""
    width = books[0].shape[1]
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    matrix = np.pad(matrix, ((0, 0), (0, width * len(books) - matrix.shape[1])))
    return [matrix[:, i * width : (i + 1) * width] for i in range(len(books))]


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of the parts nearest to it, rounded down."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntries(book) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        totals = [np.zeros(book.shape, np.int64) for book in books]
        for batch in batches:
            for i, part in enumerate(_parts(batch.column("vector"), books)):
                mine = np.arange(len(books[i]))[:, None] == search[i](part)[0]
                counts[i] += mine.sum(axis=1)
                totals[i] += mine.astype(np.int64) @ part
        rows = [(i, j, k) for i, book in enumerate(books) for j in range(len(book)) for k in range(book.shape[1])]
        part, entry, place = map(pa.array, zip(*rows, strict=True))
        sizes = np.concatenate([np.repeat(count, book.shape[1]) for count, book in zip(counts, books, strict=True)])
        yield pa.RecordBatch.from_arrays(
            [part, entry, place, pa.array(sizes), pa.array(np.concatenate([total.ravel() for total in totals]))],
            ["part", "entry", "place", "n", "total"],
        )

    sums = vectors.mapInArrow(summed, "part bigint, entry bigint, place bigint, n bigint, total bigint")
    sums = sums.groupBy("part", "entry", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    better = [book.copy() for book in books]
    for row in sums.where("n > 0").collect():
        better[row["part"]][row["entry"], row["place"]] = int(row["total"]) // row["n"]
    return better


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> Codebooks:
    """One codebook per part, from (vec_id, vector of whole numbers).

    Codebooks start as the parts of the vectors with the smallest ids.  Only they and the sums
    of each round reach the Spark driver: ``entries`` times the length of a vector.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    if not first:
        return []
    matrix = np.array([row["vector"] for row in first])
    width = -(-matrix.shape[1] // parts)
    matrix = np.pad(matrix, ((0, 0), (0, width * parts - matrix.shape[1])))
    books = [matrix[:, i * width : (i + 1) * width].copy() for i in range(parts)]
    for _ in range(rounds):
        books = _improved(vectors, books)
    return books


def compress_vectors(
    embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors, (vec_id, label, code array, error), and the codebooks.

    ``embeddings`` needs vec_id, label and the array ``embedding``; other columns are ignored.
    Vectors that are null or empty, or hold a null, NaN or infinite component, are left out, as
    are those whose length differs from that of the vector with the smallest id.  Components
    become multiples of 1/4096, rounded down; very large ones stop where squared distances
    would leave 64 bits.  If the length is no multiple of ``parts``, zeros are added.  With
    fewer vectors than ``entries`` the codebooks are that much smaller; with none they are an
    empty list.  ``error`` is the sum of the squared distances in those units.  Repeated rows
    are coded as often as they come.
    """
    if not 1 <= entries <= 63:
        raise ValueError("entries must be between 1 and 63")
    spark = embeddings.sparkSession
    ship_package(spark)
    label = embeddings.schema["label"].dataType.simpleString()
    columns = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    vectors = written(columns.mapInArrow(_scaled, f"vec_id bigint, label {label}, vector array<bigint>"), "vectors")
    first = vectors.orderBy("vec_id", "vector").select(F.size("vector")).first()
    vectors = vectors.where(F.size("vector") == (first[0] if first else 0))
    books = fit_codebooks(vectors.select("vec_id", "vector"), parts, entries, rounds)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntries(book) for book in books]
        for batch in batches:
            found = [near(part) for near, part in zip(search, _parts(batch.column("vector"), books), strict=True)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.int32)
            offsets = pa.array(np.arange(len(codes) + 1) * len(books), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.ListArray.from_arrays(offsets, codes.ravel()),
                    pa.array(sum(least for _, least in found)),
                ],
                ["vec_id", "label", "code", "error"],
            )

    return vectors.mapInArrow(coded, f"vec_id bigint, label {label}, code array<int>, error bigint"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the error summed over all vectors with the same label; nulls are one label."""
    codes = written(codes, "vector-codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(small(sums), F.col("label").eqNullSafe(F.col("of"))).drop("of")


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all components, by part, entry and place, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
