"""Removal of passages that already occurred earlier in the corpus.

A passage counts as repeated from ``window`` words on.  Documents are dealt into
blocks, and three steps read them block by block:

1. confirm: from every window the phrase with the smallest hash is picked, so equal
   windows pick equal phrases wherever they stand; phrases picked in two or more
   blocks recur.
2. locate: each block compiles its recurring phrases into an Aho-Corasick automaton
   and streams its documents through it.  Windows around a located phrase are
   hashed, once per block, to find the earliest document that holds them.
3. strip: words covered by a window that starts earlier, in this block or in one with
   a smaller doc_id, are removed.

A block's automaton holds only phrases of that block, so its size is bounded
however large the corpus, and each document is streamed through one automaton.
A phrase or window adds one row per block to a shuffle, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from ridelake.llm.common import MULTIPLIER, mixed, release_memory, text_bytes, window_hashes, with_blocks, word_spans
from ridelake.session import ship_package

#: Latin-1 characters that stand for one word in an automaton.  Words that share them
#: only add places to look at.
_CODE = 3


#: Words up to this size are compared byte for byte, longer ones by a 128-bit hash.
_EXACT = 15


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each word.

    A word of up to 15 bytes is taken whole, with its length, as a 128-bit number; a longer
    one is represented by its XXH3 hash.  Memory depends on the number of words only.
    """
    octets, lengths = np.frombuffer(data, np.uint8), ends - starts
    halves = [np.zeros(len(starts), np.uint64), lengths.astype(np.uint64) << np.uint64(56)]
    for i in range(int(min(lengths.max(initial=0), _EXACT))):
        present = np.flatnonzero(lengths > i)
        halves[i // 8][present] |= octets[starts[present] + i].astype(np.uint64) << np.uint64(i % 8 * 8)
    long = np.flatnonzero(lengths > _EXACT)
    if len(long):
        spans = zip(starts[long].tolist(), ends[long].tolist(), strict=True)
        digests = np.frombuffer(b"".join([xxh3_128_digest(data[a:b]) for a, b in spans]), np.uint64)
        halves[0][long], halves[1][long] = digests[::2], digests[1::2]
    low, high = halves
    return mixed(mixed(low) + high * MULTIPLIER), mixed(mixed(high ^ MULTIPLIER) * MULTIPLIER + low)


class _Block:
    """The words of a block's documents in one sequence, in document order."""

    def __init__(self, table: pa.Table, window: int):
        rows = table.column("row").combine_chunks()
        texts, ids = text_bytes(rows.field("text")), rows.field("doc_id").to_pylist()
        # Rows that share a doc_id are ordered by text; rows without one come last.
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i]))
        self.rows = rows.take(pa.array(order, pa.int64()))
        self.texts = [texts[i] for i in order]
        data = b"\n".join(self.texts)
        starts, ends = word_spans(data)
        self.hashes, others = word_hashes(data, starts, ends)
        #: Windows are the same if both of their hashes, 96 bits together, are.
        self.windows = window_hashes(self.hashes, window)
        self.checks = (window_hashes(others, window) >> np.uint64(32)).astype(np.uint32)
        #: Index of the first word of each document, and of the one after its last.
        offsets = np.cumsum([0] + [len(text) + 1 for text in self.texts])
        self.bounds = np.searchsorted(starts, offsets)
        #: Document of each word, and whether a window starting there ends in that document.
        self.document = np.repeat(np.arange(len(ids)), np.diff(self.bounds))
        last = self.bounds[1:][self.document[: len(self.windows)]]
        self.whole = np.arange(len(self.windows)) + window <= last


def _releasing(step: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """``step``, which works on one block, with the memory of its arrays returned when it ends."""

    @wraps(step)
    def run(*args: object) -> pa.Table:
        result = step(*args)
        release_memory()
        return result

    return run


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value in each run of ``size`` values."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _picked(block: _Block, window: int, phrase: int) -> np.ndarray:
    """Hash of the phrase that each whole window of the block picks."""
    if not block.whole.any():
        return np.zeros(0, np.uint64)
    return _smallest(window_hashes(block.hashes, phrase), window - phrase + 1)[block.whole]


@_releasing
def _block_phrases(key: tuple, table: pa.Table, window: int, phrase: int) -> pa.Table:
    picked = np.unique(_picked(_Block(table, window), window, phrase))
    return pa.table({"block": pa.repeat(key[0], len(picked)), "phrase": picked.view(np.int64)})


def _located(block: _Block, phrases: np.ndarray, phrase: int) -> np.ndarray:
    """First word of every occurrence of the given phrases in the block's documents."""
    known, first = np.unique(window_hashes(block.hashes, phrase), return_index=True)
    first = first[np.isin(known, phrases)]
    if not len(first):
        return np.zeros(0, np.int64)
    stream = block.hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_CODE].tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for at in (first * _CODE).tolist():
        automaton.add_word(stream[at : at + phrase * _CODE])
    automaton.make_automaton()
    after = np.fromiter((end + 1 for end, _ in automaton.iter(stream)), np.int64)
    return after[after % _CODE == 0] // _CODE - phrase


@_releasing
def _repeated_candidates(key: tuple, docs: pa.Table, phrases: pa.Table, window: int, phrase: int) -> pa.Table:
    """Distinct windows around located phrases, with the block's first document that has them."""
    block = _Block(docs, window)
    recurring = phrases.column("phrase").to_numpy().view(np.uint64)
    found = _located(block, recurring, phrase) if len(recurring) else np.zeros(0, np.int64)
    near = np.zeros(len(block.hashes) + 1, np.int64)
    np.add.at(near, np.maximum(found - (window - phrase), 0), 1)
    np.add.at(near, found + 1, -1)
    starts = np.flatnonzero((np.cumsum(near)[: len(block.windows)] > 0) & block.whole)
    values, first = np.unique(block.windows[starts], return_index=True)
    owner = block.rows.field("doc_id").take(pa.array(block.document[starts[first]]))
    return pa.table(
        {
            "block": pa.repeat(key[0], len(values)),
            "value": values.view(np.int64),
            "check": block.checks[starts[first]].view(np.int32),
            "doc_id": owner.cast(pa.int64()),
        }
    )


@_releasing
def _strip(docs: pa.Table, earlier: pa.Table, window: int) -> pa.Table:
    """The block's documents without the words that repeated windows cover."""
    block = _Block(docs, window)
    starts = np.flatnonzero(block.whole)
    values, checks = block.windows[starts], block.checks[starts]
    _, first, where = np.unique(values, return_index=True, return_inverse=True)
    repeated = (checks == checks[first[where]]) & (first[where] < np.arange(len(values)))
    known = earlier.column("value").to_numpy().view(np.uint64), earlier.column("check").to_numpy().view(np.uint32)
    if len(known[0]):
        order = np.argsort(known[0])
        at = order[np.minimum(np.searchsorted(known[0], values, sorter=order), len(order) - 1)]
        repeated |= (known[0][at] == values) & (known[1][at] == checks)
    cover = np.zeros(len(block.hashes) + 1, np.int64)
    np.add.at(cover, starts[repeated], 1)
    np.add.at(cover, starts[repeated] + window, -1)
    removed = np.cumsum(cover)[:-1] > 0
    n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[block.bounds])
    kept = []
    for i, text in enumerate(block.texts):
        words = text.split()
        if n_removed[i]:
            left = np.flatnonzero(~removed[block.bounds[i] : block.bounds[i + 1]])
            words = [words[at] for at in left.tolist()]
        kept.append(b" ".join(words).decode("utf-8", "replace"))
    return pa.table(
        {
            "row": block.rows,
            "n_words": pa.array(np.diff(block.bounds), pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "kept": pa.array(kept, pa.string()),
        }
    )


def strip_repeated_passages(
    docs: DataFrame, window: int = 20, phrase: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Documents with the words left after repeated passages are removed.

    Returns ``row`` (the input's columns as a struct), n_words, n_removed and ``kept``,
    the remaining words joined by one space.  A word is removed when a window of
    ``window`` consecutive words covers it whose word sequence also starts earlier: in a
    document with a smaller doc_id, or further up in the same one.  Windows are judged
    on the input, not on what is left.

    Null and blank texts have no words.  Rows that share a doc_id are ordered by text and
    then count as separate documents, so of identical rows the first keeps its words.
    Rows without doc_id come after all others; those in different blocks are compared as
    one document, which is why identical rows without doc_id lie in one block.
    """
    if not 0 < phrase <= window:
        raise ValueError("phrase must have between 1 and window words")
    ship_package(docs.sparkSession)
    blocks = with_blocks(docs, block_bytes)
    row_type = blocks.schema["row"].dataType

    by_phrase = Window.partitionBy("phrase")
    recurring = (
        blocks.groupBy("block")
        .applyInArrow(
            lambda key, table: _block_phrases(key, table, window, phrase), "block bigint, phrase bigint"
        )
        .withColumn("blocks", F.count("*").over(by_phrase))
        .where("blocks > 1")
        .select("block", "phrase")
    )
    candidates = (
        blocks.groupBy("block")
        .cogroup(recurring.groupBy("block"))
        .applyInArrow(
            lambda key, table, phrases: _repeated_candidates(key, table, phrases, window, phrase),
            "block bigint, value bigint, check int, doc_id bigint",
        )
    )
    rank = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    earlier = (
        candidates.withColumn("first", F.min(rank).over(Window.partitionBy("value", "check")))
        .where(F.col("first") < rank)
        .select("block", "value", "check")
    )
    result = T.StructType(
        [
            T.StructField("row", row_type),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept", T.StringType()),
        ]
    )
    return (
        blocks.groupBy("block")
        .cogroup(earlier.groupBy("block"))
        .applyInArrow(lambda key, table, repeats: _strip(table, repeats, window), result)
    )


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; documents left without words go.

    A text from which nothing is cut stays as it was, line breaks included.  A document
    that had no words to begin with stays too.
    """
    stripped = strip_repeated_passages(docs, window).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    return stripped.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
