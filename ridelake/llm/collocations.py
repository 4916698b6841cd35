"""Phrases whose words stand together more often than their parts suggest, per language.

Phrases are counted level by level.  A phrase can only be frequent if its first words and
its last words, each one fewer, are.  So the frequent phrases of one level are compiled into
a double-array trie and broadcast, and every text position walks the trie at the same time,
one word per step, with numpy.  Positions whose walk and whose right neighbour's walk are both
accepted begin a candidate of the next level.  Tasks count what begins at accepted positions,
and Spark sums the counts.  Until then a candidate is a single number, made of its place in the
trie and its last word; only those that prove frequent are spelled out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import small_batches, text_bytes, written
from ridelake.session import ship_package

#: Lower-cases A-Z and turns every character that ends a piece into a full stop.
_FOLD = bytes(ord(".") if c in b".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))

#: Bytes of text whose words are held at once.
_SLICE = 1 << 21

#: Bytes of text that a task takes in at once.
_BATCH = 1 << 23

#: Groups in which the phrases of a language are ranked before the whole language is.
_HEATS = 64

#: Places tried at once for the children of a state.
_WINDOW = 512

_FREE, _TAKEN = -1, -2


@dataclass
class PhraseTrie:
    """Phrases of equal length as a double array.

    The child of state ``s`` by symbol ``c`` stands at ``base[s] + c``, if ``check`` holds
    ``s`` there.  State 0 is the dead end; symbol 0 is any word that no phrase holds.
    """

    symbols: dict[bytes, int]
    roots: dict[str, int]
    base: np.ndarray
    check: np.ndarray

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next state of each state by its symbol."""
        at = np.clip(self.base[states] + symbols, 0, len(self.check) - 1)
        return np.where(self.check[at] == states, at, 0)

    def numbers(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """One number for each phrase of the trie together with a word that follows it."""
        return states * (len(self.symbols) + 1) + symbols

    def spelled(self, numbers: np.ndarray, size: int) -> tuple[pa.Array, pa.Array]:
        """Language and words of phrases of ``size`` words, by their numbers."""
        words = pa.array([b"", *self.symbols], pa.binary())
        states, symbols = np.divmod(numbers, len(self.symbols) + 1)
        parts = [words.take(pa.array(symbols))]
        for _ in range(size - 1):
            parents = self.check[states]
            parts.insert(0, words.take(pa.array(states - self.base[parents])))
            states = parents
        langs = {state: lang for lang, state in self.roots.items()}
        return pa.array([langs[state] for state in states.tolist()], pa.string()), _joined(parts)


def _joined(words: list[pa.Array]) -> pa.Array:
    """Phrases from their first words, their second words and so on."""
    return pc.binary_join_element_wise(*words, b" ")


def _add_children(trie: PhraseTrie, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Give each distinct (state, symbol) a place of its own; returns the place of every pair.

    States with many children go first.  Those with one fill the gaps that the others left.
    """
    width = int(symbols.max()) + 1
    edges, where = np.unique(states * width + symbols, return_inverse=True)
    children = edges % width
    parents, first, sizes = np.unique(edges // width, return_index=True, return_counts=True)
    places = np.empty(len(edges), np.int64)

    def reserve(size: int) -> None:
        if size > len(trie.check):
            trie.check = np.append(trie.check, np.full(size + (size >> 2) - len(trie.check), _FREE))

    cursor = 0
    for i in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
        spread = children[first[i] : first[i] + sizes[i]] - children[first[i]]
        while True:
            reserve(cursor + _WINDOW + int(spread[-1]) + 1)
            fits = cursor + np.flatnonzero(trie.check[cursor : cursor + _WINDOW] == _FREE)
            # Most places fail at the first few children, so these are tried one by one.
            for offset in spread[1:]:
                if len(fits) < 2:
                    break
                fits = fits[trie.check[fits + offset] == _FREE]
            if len(fits) and (trie.check[fits[0] + spread] == _FREE).all():
                break
            cursor += _WINDOW
        places[first[i] : first[i] + sizes[i]] = fits[0] + spread
        trie.check[fits[0] + spread] = parents[i]
    single = first[sizes == 1]
    reserve(np.count_nonzero(trie.check != _FREE) + len(single))
    places[single] = np.flatnonzero(trie.check == _FREE)[: len(single)]
    trie.check[places[single]] = parents[sizes == 1]
    trie.base = np.append(trie.base, np.zeros(len(trie.check) - len(trie.base), np.int64))
    trie.base[parents] = places[first] - children[first]
    return places[where]


def compile_trie(langs: pa.Array, phrases: pa.Array) -> PhraseTrie:
    """Trie of phrases of one length (words joined by one space), each below its language."""
    trie = PhraseTrie({}, {}, np.zeros(2, np.int64), np.full(2, _TAKEN))
    if len(phrases):
        words = pc.split_pattern(phrases, b" ").flatten().dictionary_encode()
        tongues = langs.dictionary_encode()
        trie.symbols = {word: i for i, word in enumerate(words.dictionary.to_pylist(), 1)}
        places = tongues.indices.to_numpy()
        states = _add_children(trie, np.ones(len(phrases), np.int64), places.astype(np.int64) + 1)
        for place, i in zip(*np.unique(places, return_index=True), strict=True):
            trie.roots[tongues.dictionary[place].as_py()] = int(states[i])
        for symbols in words.indices.to_numpy().reshape(len(phrases), -1).T:
            states = _add_children(trie, states, symbols.astype(np.int64) + 1)
    used = int(np.flatnonzero(trie.check != _FREE)[-1]) + 1
    # The last place stays taken, so that no step beyond the array finds a child.
    trie.check = np.append(trie.check[:used], _TAKEN).astype(np.int32)
    trie.base = np.append(trie.base[:used], 0).astype(np.int32)
    return trie


def _slices(texts: list[bytes]) -> Iterator[bytes]:
    """The texts in slices of about ``_SLICE`` bytes; very long ones are cut where a piece ends."""
    waiting: list[bytes] = []
    size = 0
    for text in texts:
        start = 0
        while len(text) - start > 2 * _SLICE:
            ends = [at for mark in b".,;:!?\n\v\f\r" if (at := text.find(mark, start + _SLICE)) >= 0]
            if not ends:
                break
            yield text[start : min(ends)]
            start = min(ends)
        waiting.append(text[start:])
        size += len(text) - start
        if size >= _SLICE:
            yield b".".join(waiting)
            waiting, size = [], 0
    yield b".".join(waiting)


def _numbered(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """Number of each word in order, and the word of each number; 0 stands between pieces."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    numbers[b"."]  # No word holds a full stop.
    words = text.translate(_FOLD).replace(b".", b" . ").split()
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), list(numbers)


def _phrase_counts(text: bytes, size: int) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``size`` words in a text, and how often each occurs there."""
    ids, words = _numbered(text)
    spelled = pa.array(words, pa.binary())
    if size == 1:
        return spelled[1:], np.bincount(ids, minlength=len(words))[1:]
    if len(ids) < size:
        return pa.array([], pa.binary()), np.zeros(0, np.int64)
    # Runs of words within a piece are told apart by numbers of their own.
    runs = ids
    for i in range(1, size):
        before, after = runs[:-1], ids[i:]
        known = np.unique(before * len(words) + after, return_inverse=True)[1] + 1
        runs = np.where((before > 0) & (after > 0), known, 0)
    found, first, counts = np.unique(runs, return_index=True, return_counts=True)
    first, counts = first[found > 0], counts[found > 0]
    return _joined([spelled.take(pa.array(ids[first + i])) for i in range(size)]), counts


def _candidate_counts(text: bytes, size: int, trie: PhraseTrie, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the phrases of ``size`` words that may be frequent, and how often each occurs in a text."""
    ids, words = _numbered(text)
    if len(ids) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbols = np.fromiter((trie.symbols.get(word, 0) for word in words), np.int64, len(words))[ids]
    states = np.full(len(ids), trie.roots.get(lang, 0))
    for i in range(size - 1):
        states = trie.step(states[: len(ids) - i], symbols[i:])
    begins = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
    return np.unique(trie.numbers(states[begins], symbols[begins + size - 1]), return_counts=True)


def count_phrases(docs: DataFrame, size: int, least: int = 1, trie: Broadcast | None = None) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times or more within pieces: (lang, phrase, n).

    With the trie of the frequent phrases one word shorter, phrases that cannot be frequent
    are left out, and the others are shuffled and summed as numbers.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text")), strict=True):
                by_lang[lang].append(text)
            for lang, texts in by_lang.items():
                for text in _slices(texts):
                    if trie:
                        numbers, counts = _candidate_counts(text, size, trie.value, lang)
                        found = {"number": pa.array(numbers)}
                    else:
                        phrases, counts = _phrase_counts(text, size)
                        found = {"lang": pa.repeat(lang, len(phrases)), "phrase": phrases}
                    yield pa.RecordBatch.from_pydict(found | {"n": pa.array(counts)})

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, phrases = trie.value.spelled(batch.column("number").to_numpy(), size)
            yield pa.RecordBatch.from_pydict({"lang": langs, "phrase": phrases, "n": batch.column("n")})

    keys = {"number": "bigint"} if trie else {"lang": "string", "phrase": "binary"}
    rows = docs.mapInArrow(counted, ", ".join(f"{key} {kind}" for key, kind in keys.items()) + ", n bigint")
    sums = rows.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return sums.mapInArrow(spelled, "lang string, phrase binary, n bigint") if trie else sums


def _trie_of(frequent: DataFrame, most_bytes: int) -> Broadcast | None:
    """Broadcast trie of frequent phrases, or None if they take more than ``most_bytes``."""
    size = frequent.agg(F.sum(F.octet_length("phrase") + 32)).first()[0] or 0
    if size > most_bytes:
        return None
    found = frequent.select("lang", "phrase").toArrow()
    trie = compile_trie(*(column.combine_chunks() for column in found.columns))
    return frequent.sparkSession.sparkContext.broadcast(trie)


def _spelled(words: Column) -> Column:
    """Words as a phrase, in the form in which phrases are counted."""
    return F.array_join(words, " ").cast("binary")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase (lang, phrase, words, a) with its weakest cut: adds l, r and score.

    Decimals keep the products exact.
    """
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang",
        "phrase",
        "a",
        "cut",
        _spelled(F.slice("words", 1, F.col("cut"))).alias("head"),
        _spelled(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("tail"),
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    exact = "1000000 * CAST(a AS DECIMAL(15, 0)) * a div (CAST(l AS DECIMAL(19, 0)) * r)"
    return (
        cuts.join(heads, ["lang", "head"])
        .join(tails, ["lang", "tail"])
        .withColumn("score", F.expr(exact))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    )


def find_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    most: int = 2000,
    contained_percent: int = 50,
    trie_bytes: int = 1 << 26,
) -> DataFrame:
    """The ``most`` strongest phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` needs text and lang; other columns are ignored, a null text is empty, and a null
    lang is ``und``.  A-Z are lower-cased, texts are cut into pieces at ``. , ; : ! ?`` and line
    ends, and pieces into words at blanks and tabs.  Within a language, n counts all words, and
    a phrase all its occurrences within pieces, overlaps included.

    Phrases of 2 to ``max_words`` words that occur ``a >= min_count`` times are scored by
    ``1000000 * a * a / (l * r)``, rounded down, where l and r count the two parts of a cut; the
    cut with the lowest score counts, the first among equals.  A phrase is left out if a longer
    one holds it and occurs at least ``contained_percent`` percent as often.  Ranks go by score,
    then a, both descending, then by the phrase's bytes.

    Repeated rows count as often as they come.  Without documents the result is empty.  If the
    frequent phrases of a level take more than ``trie_bytes``, no trie is broadcast and the next
    level counts all phrases: more to shuffle, the same result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    with small_batches(docs.sparkSession, _BATCH):
        words = written(count_phrases(texts, 1), "phrases-1")
        levels = [words.where(F.col("n") >= min_count)]
        for size in range(2, max_words + 1):
            trie = _trie_of(levels[-1], trie_bytes)
            levels.append(written(count_phrases(texts, size, min_count, trie), f"phrases-{size}"))
            if trie:
                trie.destroy()
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.union(level)
    split = F.split(F.col("phrase").cast("string"), " ")
    phrases = counts.select("lang", "phrase", split.alias("words"), F.col("n").alias("a")).where(F.size("words") > 1)
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> "
        "transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))"
    )
    held = (
        phrases.where(F.size("words") > 2)
        .select("lang", "a", F.explode(inner).alias("held"))
        .groupBy("lang", _spelled(F.col("held")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    best_first = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    heat = F.pmod(F.xxhash64("phrase"), F.lit(_HEATS))
    return (
        _scored(phrases, counts)
        .join(held, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True)))
        # No phrase beyond the limit in its heat can be within it overall.
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", heat).orderBy(*best_first)))
        .where(F.col("rank") <= most)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("bigint"))
        .where(F.col("rank") <= most)
        .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
        .select("lang", "rank", F.col("phrase").cast("string").alias("phrase"), "a", "l", "r", "n", "score")
    )
