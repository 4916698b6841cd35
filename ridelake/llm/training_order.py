"""Token sequences written in training order.

Documents become sequences of equal length.  A keyed Feistel network permutes their
numbers, and numbers that fall outside the range are permuted again until they fall
inside (cycle walking), so every sequence gets its own slot among all of them without
a sort or a table of random numbers.  Shards hold equal runs of slots in records of equal
size.  A training job reads them one after another and, after a stop, goes on at any slot.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import mixed, passing_folder, passing_shuffles, small
from ridelake.session import ship_package
from ridelake.sources.tables import path_exists

#: Split pattern that belongs to byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes before the tokens of a record.
HEADER = 17

#: Most bytes of shards that one task writes.
TASK_BYTES = 1 << 30

SEQUENCE_SCHEMA = "slot bigint, doc_id bigint, part int, n_tokens int, tokens binary, shard int"


class SlotPermutation:
    """A permutation of 0 to size - 1 that is fixed by a key."""

    def __init__(self, size: int, key: int, rounds: int = 6):
        self.size = np.uint64(size)
        self.half = np.uint64(max(1, math.ceil(max(size - 1, 1).bit_length() / 2)))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = mixed(np.arange(rounds, dtype=np.uint64) + np.uint64(rounds * key + 1))

    def _walk(self, values: np.ndarray, forward: bool) -> np.ndarray:
        out = np.array(values, np.uint64)
        left = np.arange(len(out))
        while len(left):
            high, low = out[left] >> self.half, out[left] & self.mask
            for key in self.keys if forward else self.keys[::-1]:
                if forward:
                    high, low = low, high ^ (mixed(low ^ key) & self.mask)
                else:
                    high, low = low ^ (mixed(high ^ key) & self.mask), high
            out[left] = high << self.half | low
            left = left[out[left] >= self.size]
        return out.astype(np.int64)

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        """Slots of sequence numbers."""
        return self._walk(numbers, True)

    def numbers(self, slots: np.ndarray) -> np.ndarray:
        """Sequence numbers in slots."""
        return self._walk(slots, False)


@lru_cache(maxsize=2)
def load_encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def sequences(text: str | None, encoding: tiktoken.Encoding, length: int) -> list[tuple[int, bytes]]:
    """A text's tokens in records of ``length`` little-endian 16-bit ids, each with its number of tokens.

    The text ends with the first id beyond the vocabulary, which also fills up the last
    record but is counted only once.  Null and empty texts give no record.
    """
    if not text:
        return []
    coded = encoding.encode_to_numpy(text, disallowed_special=())
    held = np.full((len(coded) // length + 1) * length, encoding.n_vocab, "<u2")
    held[: len(coded)] = coded
    data, left = held.tobytes(), len(coded) + 1
    return [(min(length, left - at), data[2 * at : 2 * (at + length)]) for at in range(0, len(held), length)]


def token_sequences(docs: DataFrame, ranks: str, length: int) -> DataFrame:
    """All records of all documents: (doc_id, part, n_tokens, tokens)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                pairs = zip(*(column.to_pylist() for column in batch.slice(at, 500).columns), strict=True)
                rows = [
                    (doc_id, part, size, tokens)
                    for doc_id, text in pairs
                    for part, (size, tokens) in enumerate(sequences(text, encoding, length))
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                    ["doc_id", "part", "n_tokens", "tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, part int, n_tokens int, tokens binary")


def record_place(slot: int, length: int = 1024, shard_sequences: int = 8192) -> tuple[int, int]:
    """Where a slot's record stands: its shard, and the first byte of its tokens in the shard's file."""
    return slot // shard_sequences, slot % shard_sequences * _stride(length) + HEADER


def _stride(length: int) -> int:
    """Bytes of a record: header, tokens and a line feed."""
    return HEADER + 2 * length + 1


def _records(rows: pa.RecordBatch, length: int) -> bytes:
    """The records of sequences, one behind the other."""
    layout = [("known", "u1"), ("doc_id", ">i8"), ("part", ">i4"), ("n_tokens", ">i4"), ("tokens", f"V{2 * length}")]
    out = np.zeros(rows.num_rows, [*layout, ("end", "u1")])
    out["known"] = rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    out["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
    out["part"], out["n_tokens"] = rows["part"].to_numpy(), rows["n_tokens"].to_numpy()
    out["tokens"] = np.frombuffer(b"".join(rows["tokens"].to_pylist()), f"V{2 * length}")
    out["end"] = ord("\n")
    return out.tobytes()


def _shard_records(ordered: DataFrame, length: int, shard_sequences: int) -> DataFrame:
    """Records of whole Parquet files, each the sequences of one shard in order: (shard, slot, records).

    A row holds the records of up to 1,024 slots, from ``slot`` on, without the last line feed.
    """

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for rows in pq.ParquetFile(pa.BufferReader(content.as_buffer())).iter_batches(1024):
                    slot = rows["slot"][0].as_py()
                    columns = [[slot // shard_sequences], [slot], [_records(rows, length)[:-1]]]
                    types = (pa.int32(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                        ["shard", "slot", "records"],
                    )

    return ordered.select("content").mapInArrow(lay_out, "shard int, slot bigint, records binary")


def write_training_order(
    docs: DataFrame, ranks: str, path: str, key: int = 1, length: int = 1024, shard_sequences: int = 8192
) -> DataFrame:
    """Write all sequences of ``docs`` in training order and return them as a table.

    ``ranks`` is the content of a byte-level rank file of at most 65,535 tokens.  ``path``
    must not exist yet.  Its folder ``shards`` gets one folder per shard, ``shard=0`` and so
    on, with one plain file: the shard's slots in order, each a record of the same size, so
    a reader finds any slot by arithmetic (``record_place``).  A record is 17 bytes of
    header, ``length`` little-endian 16-bit ids and a line feed.  The header holds 1 if the
    document has an id, the id (8 bytes), the part and the number of tokens (4 bytes each).

    The table's columns are those of ``read_shards``; other columns of ``docs`` are ignored.
    Repeated rows are separate sequences, and null and empty texts give none.

    Texts are encoded once, into compressed files.  A sequence's number is its row in its
    file there plus the rows of the files before, so numbers are dense without a sort.  The
    shuffle into training order ends in compressed files too, and records get their full
    size only when the encoded texts and the shuffle's files are gone: at no time does the
    disk hold all of them.
    """
    spark = docs.sparkSession
    if path_exists(spark, f"{path}/shards"):
        raise FileExistsError(f"{path} already holds a training order")
    ship_package(spark)
    with passing_folder(spark, "ordered-sequences") as ordered:
        with passing_folder(spark, "encoded-texts") as encoded:
            token_sequences(docs, ranks, length).write.option("compression", "zstd").parquet(encoded)
            with passing_shuffles(spark):
                _write_ordered(spark, encoded, ordered, key, length, shard_sequences)
        (
            _shard_records(spark.read.format("binaryFile").load(ordered), length, shard_sequences)
            .sortWithinPartitions("shard", "slot")
            # The text writer puts the bytes down as they are, with a line feed behind each row.
            .select("shard", F.col("records").cast("string"))
            .write.partitionBy("shard")
            .option("compression", "none")
            .text(f"{path}/shards")
        )
    return read_shards(spark, path, length, shard_sequences)


def _write_ordered(
    spark: SparkSession, encoded: str, ordered: str, key: int, length: int, shard_sequences: int
) -> None:
    """Give every encoded sequence its slot and write them in order, one compressed file per shard."""
    rows = spark.read.schema("doc_id bigint, part int, n_tokens int, tokens binary").parquet(encoded)
    rows = rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = sorted(map(tuple, rows.groupBy("file").count().collect()))
    firsts = list(accumulate((count for _, count in files), initial=0))
    order = SlotPermutation(firsts[-1], key)
    before = spark.createDataFrame(
        [(file, first) for (file, _), first in zip(files, firsts, strict=False)], "file string, before bigint"
    )

    @F.pandas_udf("bigint")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(order.slots(numbers.to_numpy()))

    placed = rows.join(small(before), "file").withColumn("slot", slot(F.col("before") + F.col("row")))
    shards = max(1, math.ceil(firsts[-1] / shard_sequences))
    # A task writes a run of shards: few enough to keep all cores busy, and at most about 1 GB.
    run = max(1, min(TASK_BYTES // (shard_sequences * _stride(length)), shards // spark.sparkContext.defaultParallelism))
    (
        placed.withColumn("shard", F.expr(f"int(slot div {shard_sequences})"))
        .repartitionById(math.ceil(shards / run), F.expr(f"int(shard div {run})"))
        .sortWithinPartitions("shard", "slot")
        .select("slot", "doc_id", "part", "n_tokens", "tokens", "shard")
        .write.partitionBy("shard")
        .option("compression", "zstd")
        .parquet(ordered)
    )


def read_shards(spark: SparkSession, path: str, length: int = 1024, shard_sequences: int = 8192) -> DataFrame:
    """The sequences that ``write_training_order`` left in ``path``: (slot, doc_id, part, n_tokens, tokens, shard)."""
    files = spark.read.format("binaryFile").load(f"{path}/shards")
    if "shard" not in files.columns:
        return spark.createDataFrame([], SEQUENCE_SCHEMA)
    stride = _stride(length)
    at = F.explode(F.expr(f"sequence(0, int(length div {stride}) - 1)")).alias("at")

    def piece(start: int, size: int) -> Column:
        return F.substring("content", F.col("at") * stride + start + 1, F.lit(size))

    def number(start: int, size: int) -> Column:
        return F.conv(F.hex(piece(start, size)), 16, -10)

    return files.select("shard", "content", at).select(
        (F.col("shard").cast("bigint") * shard_sequences + F.col("at")).alias("slot"),
        F.when(piece(0, 1) == F.lit(b"\1"), number(1, 8).cast("bigint")).alias("doc_id"),
        number(9, 4).cast("int").alias("part"),
        number(13, 4).cast("int").alias("n_tokens"),
        piece(HEADER, 2 * length).alias("tokens"),
        "shard",
    )


def from_slot(table: DataFrame, slot: int, shard_sequences: int = 8192) -> DataFrame:
    """The sequences from ``slot`` on; earlier shards are not opened."""
    return table.where((F.col("shard") >= slot // shard_sequences) & (F.col("slot") >= slot))
