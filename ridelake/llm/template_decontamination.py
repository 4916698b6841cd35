"""Documents that repeat benchmark questions, also with other names and numbers.

Texts become templates: numbers, units and names turn into typed placeholders, other
words are lower-cased and lose their punctuation.  Windows of template words are hashed
and looked up among those of the benchmark.  Where they meet, changed words behind the
placeholders must agree: one value of the question stands for one value of the document.
That separates a re-parameterised question from text that merely has its shape.  Unchanged
words count whatever stands elsewhere; their windows are looked up as well, so copies in
another case or without punctuation are found.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ridelake.llm.common import releasing, text_slices, window_hashes
from ridelake.session import ship_package

#: Units of measure and currencies, as they stand after numbers.
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg lb lbs oz ton tons tonne tonnes gram grams kilogram kilograms pound pounds ounce ounces ml l liter liters "
    "litre litres gallon gallons s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month "
    "months year years percent dollar dollars cent cents euro euros usd eur gbp mph kph kmh hz khz mhz ghz w kw v kb mb "
    "gb tb degree degrees celsius fahrenheit".split()
)
_PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”‘’«»„…–—¿¡"
_NO_PUNCTUATION = str.maketrans("", "", _PUNCTUATION)
_WORD, _NUMBER, _UNIT, _NAME = range(4)
_PLACEHOLDERS = np.array([0, *(xxh3_64_intdigest(f"<{kind}>") for kind in ("number", "unit", "name"))], np.uint64)

#: Mark of an item's words that a text repeats with another value.
_CHANGED = 1

#: Characters of text turned into templates at once.
_SLICE = 1 << 21


def _word_form(word: str) -> tuple[int, int, bool, bool]:
    """Hash of a word without case and punctuation, its kind of placeholder, whether a sentence ends there, and whether it is a word."""
    core = word.strip(_PUNCTUATION)
    lower = core.lower()
    letters = core.isalpha()
    if not letters and any(map(str.isdigit, core)):
        kind = _NUMBER
    elif lower in UNITS:
        kind = _UNIT
    else:
        kind = _NAME if core[:1].isupper() and core[1:] == lower[1:] else _WORD
    plain = lower if core.isascii() else core.casefold()
    if not letters:
        plain = plain.translate(_NO_PUNCTUATION)
    return xxh3_64_intdigest(plain), kind, word.rstrip("\"'”’»)")[-1:] in (".", "!", "?", ":"), bool(core)


class Templates:
    """Templates of several texts, in one sequence of words.

    ``windows`` are those of template words and ``plain_windows`` those of the words
    themselves, which stay the same in another case or without punctuation.
    """

    def __init__(self, texts: list[str], window: int):
        index: defaultdict[str, int] = defaultdict()
        index.default_factory = index.__len__
        codes = [np.fromiter(map(index.__getitem__, text.split()), np.int64) for text in texts]
        bounds = np.cumsum([0, *map(len, codes)])
        codes = np.concatenate([np.zeros(0, np.int64), *codes])
        forms = list(zip(*map(_word_form, index), strict=True)) or [()] * 4
        plain, kinds, ends, is_word = (
            np.array(form, kind)[codes] for form, kind in zip(forms, (np.uint64, np.int8, bool, bool), strict=True)
        )
        # A capital that opens a sentence does not make a name.
        opens = np.concatenate([[True], ends])
        opens[bounds[:-1]] = True
        kinds[(kinds == _NAME) & opens[:-1]] = _WORD
        # Punctuation that stands alone is no word.
        self.bounds = np.concatenate([[0], np.cumsum(is_word)])[bounds]
        self.surface, self.kinds = plain[is_word], kinds[is_word]
        self.hashes = np.where(self.kinds == _WORD, self.surface, _PLACEHOLDERS[self.kinds])
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.windows = window_hashes(self.hashes, window)
        self.plain_windows = window_hashes(self.surface, window)
        #: Words from each place to the end of its text.
        self.left = self.bounds[1:][self.owner] - np.arange(len(self.owner))


def _in_runs(flags: np.ndarray, size: int) -> np.ndarray:
    """Which places belong to a run of at least ``size`` set flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= size
    steps = np.zeros(len(flags) + 1, np.int8)
    steps[starts[long]] = 1
    steps[ends[long]] = -1
    return np.cumsum(steps[:-1]) > 0


@dataclass
class Questions:
    """Templates of benchmark items with their windows, plain and template ones, sorted by hash."""

    ids: list[int | None]
    templates: Templates
    window: int
    min_share: float
    passage: int

    def __post_init__(self):
        places = np.flatnonzero(self.templates.left >= self.window)
        # A window made mostly of placeholders fits any text.
        slots = np.concatenate([[0], np.cumsum(self.templates.kinds != _WORD)])
        shaped = places[2 * (slots[places + self.window] - slots[places]) <= self.window]
        keys = [self.templates.plain_windows[places], self.templates.windows[shaped]]
        known = [places, shaped]
        # An item shorter than a window is one whole window of its own size.
        sizes, starts = np.diff(self.templates.bounds), self.templates.bounds[:-1]
        self.short = np.unique(sizes[(sizes > 0) & (sizes < self.window)]).tolist()
        for size in self.short:
            known.append(starts[sizes == size])
            keys.append(window_hashes(self.templates.surface, size)[known[-1]])
        keys, known = np.concatenate(keys), np.concatenate(known)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], known[order]
        # Most windows of a text are in no item; one look at their upper bits tells.
        self.bits = max(10, (8 * len(keys)).bit_length())
        self.likely = np.zeros(1 << self.bits, bool)
        self.likely[keys >> np.uint64(64 - self.bits)] = True

    def _met(self, docs: Templates, windows: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """(place in the texts, place in the items) wherever one of ``windows``, each of ``size`` words, is known."""
        at = np.flatnonzero(self.likely[windows >> np.uint64(64 - self.bits)] & (docs.left[: len(windows)] >= size))
        first = np.searchsorted(self.keys, windows[at])
        last = np.searchsorted(self.keys, windows[at], side="right")
        for i in np.flatnonzero(first < last).tolist():
            for place in self.places[first[i] : last[i]].tolist():
                yield int(at[i]), place

    def found(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """(text, item, words found, words that differ) for each item that a text repeats."""
        docs, questions = Templates(texts, self.window), self.templates
        windows = [(docs.plain_windows, self.window), (docs.windows, self.window)]
        windows += [(window_hashes(docs.surface, size), size) for size in self.short]
        aligned = {
            (int(docs.owner[at]), int(questions.owner[place]), at - place)
            for hashes, size in windows
            for at, place in self._met(docs, hashes, size)
        }
        sizes = np.diff(questions.bounds)
        covered: dict[tuple[int, int], np.ndarray] = {}
        passages = set()
        for doc, item, shift in sorted(aligned):
            known = covered.setdefault((doc, item), np.zeros(sizes[item], np.int8))
            start = questions.bounds[item]
            low = max(start, docs.bounds[doc] - shift)
            high = min(questions.bounds[item + 1], docs.bounds[doc + 1] - shift)
            same, repeated = self._repeated(docs, low, high, shift, min(self.window, sizes[item]))
            if _in_runs(same, self.passage).any():
                passages.add((doc, item))
            part = known[low - start : high - start]
            np.maximum(part, np.where(repeated, 1 + same, 0), out=part)
        return [
            (doc, item, int(np.count_nonzero(known)), int(np.count_nonzero(known == _CHANGED)))
            for (doc, item), known in covered.items()
            if (doc, item) in passages or np.count_nonzero(known) >= self.min_share * sizes[item]
        ]

    def _repeated(self, docs: Templates, low: int, high: int, shift: int, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words ``low`` to ``high`` of the items stand unchanged in the documents ``shift`` words on, and which are repeated."""
        there, questions = slice(low + shift, high + shift), self.templates
        asked, given = questions.surface[low:high], docs.surface[there]
        same = asked == given
        fits = same | (questions.hashes[low:high] == docs.hashes[there])
        if not same.all():
            # Each value of the question stands for the one that most often takes its place; words
            # with another value are not repeated, but the windows without them still are.
            slots = np.flatnonzero(_in_runs(fits, window) & (questions.kinds[low:high] != _WORD))
            pairs = list(zip(asked[slots].tolist(), given[slots].tolist(), strict=True))
            often = sorted(Counter(pairs).items(), key=lambda entry: (entry[1], entry[0][0] == entry[0][1]))
            value = dict(pair for pair, _ in often)
            fits[slots] = [old == new or value[old] == new for old, new in pairs]
        return same, _in_runs(fits, window)


def question_blocks(
    benchmark: DataFrame, window: int, min_share: float, passage: int, block_bytes: int
) -> Iterator[Questions]:
    """The benchmark's items in blocks of about ``block_bytes``, each small enough to send to every task."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        templates = Templates([row["text"] for row in rows], window)
        yield Questions([row["item_id"] for row in rows], templates, window, min_share, passage)


def find_benchmark_questions(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_share: float = 0.5,
    passage: int = 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Benchmark items that documents repeat: (doc_id, item_id, words_found, words_changed).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  An item is found when
    consistent windows of ``window`` template words cover at least ``min_share`` of its
    words, or when a text repeats ``passage`` of its words in a row unchanged, however long
    the item is.  An item shorter than a window is found where all its words stand
    unchanged.  words_changed counts those that differ from the item, as its numbers may.
    Case and punctuation never count.  Null and blank texts match nothing.  Items made
    mostly of placeholders are found unchanged, but not with other values, since their
    shape fits any text.  Repeated rows are judged, and returned, one by one.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id bigint, item_id bigint, words_found bigint, words_changed bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for questions in question_blocks(benchmark, window, min_share, passage, block_bytes):

        @releasing
        def searched(batches: Iterator[pa.RecordBatch], questions: Questions = questions) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = [
                    (ids[start + doc], questions.ids[item], words, changed)
                    for start, texts in text_slices(batch.column("text"), _SLICE)
                    for doc, item, words, changed in questions.found(texts)
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in columns],
                    ["doc_id", "item_id", "words_found", "words_changed"],
                )

        found = found.union(docs.select("doc_id", "text").mapInArrow(searched, schema))
    return found


def without_benchmark_questions(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_share: float = 0.5,
    passage: int = 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    for questions in question_blocks(benchmark, window, min_share, passage, block_bytes):

        @releasing
        def cleaned(batches: Iterator[pa.RecordBatch], questions: Questions = questions) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for start, texts in text_slices(batch.column("row").field("text"), _SLICE):
                    clean[[start + hit[0] for hit in questions.found(texts)]] = False
                yield batch.filter(pa.array(clean))

        rows = rows.mapInArrow(cleaned, rows.schema)
    return rows.select("row.*")
