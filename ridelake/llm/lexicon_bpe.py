"""Byte-pair encoding through a lexicon of frequent words.

The corpus's frequent words are encoded once and compiled into a minimal acyclic
transducer: words share prefixes and suffixes, and the numbers on a word's path add up to
its place in a table of token ids.  The automaton is one flat array file that every
executor gets and maps into memory.  Words that it does not hold are merged pair by pair,
by the vocabulary's merge ranks, so every text gets exactly the tokenizer's ids.

Tokenizer files are those of the ``tokenizers`` library with a BPE model over byte-level
characters, a word-end suffix, lower-casing and a split pattern that drops white space.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import Split

from ridelake.llm.common import releasing, text_slices
from ridelake.session import ship_package

#: Characters encoded together.
_SLICE = 1 << 21

#: Characters whose words are counted together.
_COUNTED = 1 << 24

#: Distinct parts between white space, and their token ids, that a worker remembers before it starts afresh.
_REMEMBERED = 1 << 21

#: Characters below this one, Latin letters and signs, are the same in all Unicode versions.
_SETTLED = "\u0250"

_MARKS = frozenset(".,;:!?|")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + i) for i, byte in enumerate(shifted)}


def unspaced(text: str) -> list[str]:
    """Parts of a text that no word crosses: what stands between white space.

    ``str.split`` also cuts at four control characters that belong to words; a text that
    has them is one part.
    """
    return [text] if _SEPARATORS.search(text) else text.split()


class WordTokenizer:
    """Splits texts into words and merges words into token ids."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or not split["invert"] or spec["decoder"] or spec["post_processor"]:
            raise ValueError("not a word-level BPE tokenizer of the supported form")
        self.definition = definition
        merges = [tuple(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        self._merges = BPE(
            vocab=model["vocab"], merges=merges, end_of_word_suffix=model["end_of_word_suffix"], cache_capacity=0
        )
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.names = {i: token for token, i in (model["vocab"] | self.special).items()}
        self._pieces = regex.compile(split["pattern"]["Regex"])
        self._specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._characters = _byte_characters()
        # The tokenizer library's own rules, for characters on which Unicode tables differ.
        self._normalizer = Tokenizer.from_str(definition).normalizer
        self._splitter = Split(Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"])

    def __reduce__(self):
        return load_tokenizer, (self.definition,)

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens stay whole."""
        # Most parts are a plain word, or one with a mark behind it, and need no pattern.
        core = text[:-1] if text[-1:] in _MARKS else text
        if core.isascii() and core.isalpha():
            return [core.lower(), text[-1]] if len(core) < len(text) else [core.lower()]
        if not self._specials or not self._specials.search(text):
            return self._words(text)
        found, at = [], 0
        for match in self._specials.finditer(text):
            found += [*self._words(text[at : match.start()]), match.group()]
            at = match.end()
        return found + self._words(text[at:])

    def _words(self, text: str) -> list[str]:
        if text.isascii() or max(text) < _SETTLED:
            return self._pieces.findall(unicodedata.normalize("NFC", text).lower())
        return [word for word, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(text))]

    def merge(self, word: str) -> list[int]:
        """Token ids of one word, merged pair by pair in the order of the vocabulary's ranks."""
        if word in self.special:
            return [self.special[word]]
        characters = self._characters
        return [token.id for token in self._merges.tokenize("".join([characters[b] for b in word.encode("utf-8", "replace")]))]


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a file's content, built once per process."""
    return WordTokenizer(definition)


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """A minimal acyclic transducer from words to token ids, as one flat array.

    Words are added in order; once a branch is complete, states with equal endings become
    one.  Each arc carries how many words sort before those behind it, so the sum over a
    word's path is its place in the id table.
    """
    words = sorted(word for word in entries if word)
    known: dict[tuple, int] = {}
    arcs: list[tuple] = []  # per state: (byte, target) pairs and whether a word ends there
    behind: list[int] = []  # words that can be completed from a state

    def close(final: bool, out: list[tuple[int, int]]) -> int:
        key = (final, *out)
        if key not in known:
            known[key] = len(arcs)
            arcs.append(key)
            behind.append(final + sum(behind[target] for _, target in out))
        return known[key]

    # The path of the last word: per depth, whether a word ends there and its closed arcs.
    path: list[list] = [[False, []]]
    last = b""
    for word in [*words, b""]:
        shared = len(os.path.commonprefix([last, word]))
        for depth in range(len(last), shared, -1):
            state = close(*path.pop())
            path[-1][1].append((last[depth - 1], state))
        path += [[False, []] for _ in range(len(word) - shared)]
        path[-1][0] |= bool(word)
        last = word
    root = close(*path.pop())

    keys, targets, skips = [], [], []
    for state, (final, *out) in enumerate(arcs):
        skip = int(final)
        for byte, target in out:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(skip)
            skip += behind[target]
    finals = [int(state[0]) for state in arcs]
    ids = [entries[word] for word in words]
    offsets = np.cumsum([0, *map(len, ids)])
    parts = [keys, targets, skips, finals, offsets, [i for word in ids for i in word]]
    head = np.array([root, *map(len, parts)], np.int64)
    return np.concatenate([head, *(np.asarray(part, np.int64) for part in parts)])


class Lexicon:
    """Looks words up in a compiled lexicon."""

    def __init__(self, flat: np.ndarray):
        self.root, *sizes = flat[:7].tolist()
        ends = np.cumsum([7, *sizes])
        self.keys, self.targets, self.skips, self.finals, self.offsets, self.ids = (
            flat[a:b] for a, b in zip(ends, ends[1:], strict=False)
        )

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the id table, or -1.  All words advance byte by byte together."""
        place = np.full(len(words), -1, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        left = np.flatnonzero(lengths > 0) if len(self.keys) else np.zeros(0, np.int64)
        state, total, depth = np.full(len(left), self.root), np.zeros(len(left), np.int64), 0
        while len(left):
            wanted = state << 8 | data[starts[left] + depth]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[arc] == wanted
            left, arc, total = left[known], arc[known], total[known]
            state, total, depth = self.targets[arc], total + self.skips[arc], depth + 1
            done = lengths[left] == depth
            ends = done & (self.finals[state] == 1)
            place[left[ends]] = total[ends]
            left, state, total = left[~done], state[~done], total[~done]
        return place


class LexiconEncoder:
    """Encodes batches of texts with a compiled lexicon and exact merges for the rest."""

    def __init__(self, tokenizer: WordTokenizer, file: str):
        self.tokenizer, self._file = tokenizer, file
        self._forget()

    def __reduce__(self):
        return load_encoder, (self.tokenizer, self._file)

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(np.load(SparkFiles.get(self._file), mmap_mode="r"))

    def _word_ids(self, words: set[str]) -> dict[str, list[int]]:
        ordered = list(words)
        places = self.lexicon.places([word.encode("utf-8", "replace") for word in ordered]).tolist()
        offsets, ids = self.lexicon.offsets, self.lexicon.ids
        return {
            word: ids[offsets[at] : offsets[at + 1]].tolist() if at >= 0 else self.tokenizer.merge(word)
            for word, at in zip(ordered, places, strict=True)
        }

    def _forget(self) -> None:
        """Start with no remembered parts."""
        self._index: defaultdict[str, int] = defaultdict()
        self._index.default_factory = self._index.__len__
        self._decoded: list[str] = []
        self._sizes, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _remember(self, chunks: list[str]) -> None:
        """Encode parts that were not seen before; they stand last in the index."""
        split = list(map(self.tokenizer.words, chunks))
        table = self._word_ids({word for words in split for word in words})
        ids = [table[words[0]] if len(words) == 1 else [i for word in words for i in table[word]] for words in split]
        names = self.tokenizer.names
        self._decoded += [" ".join([names[i] for i in chunk]) for chunk in ids]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        self._sizes, self._ids = np.concatenate([self._sizes, sizes]), np.concatenate([self._ids, flat])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """Token ids and decoded text of each text."""
        if len(self._index) + len(self._ids) > _REMEMBERED:
            self._forget()
        known = len(self._index)
        coded = []
        for text in texts:
            chunks = unspaced(text)
            coded.append(np.fromiter(map(self._index.__getitem__, chunks), np.int64, len(chunks)))
        self._remember(list(islice(self._index, known, None)))
        firsts = np.cumsum(self._sizes) - self._sizes
        encoded, texts_back = [], []
        for chunks in coded:
            lengths = self._sizes[chunks]
            shift = np.repeat(firsts[chunks] - (np.cumsum(lengths) - lengths), lengths)
            encoded.append(self._ids[shift + np.arange(len(shift))])
            texts_back.append(" ".join(filter(None, map(self._decoded.__getitem__, chunks.tolist()))))
        return encoded, texts_back


@lru_cache(maxsize=1)
def load_encoder(tokenizer: WordTokenizer, file: str) -> LexiconEncoder:
    """The encoder for a lexicon file, built once per process; that of an earlier file goes, with all it remembers."""
    return LexiconEncoder(tokenizer, file)


def frequent_words(docs: DataFrame, tokenizer: WordTokenizer, most: int) -> DataFrame:
    """The ``most`` most frequent words of all texts, ties by name: (word, n)."""

    def totals(chunks: Counter[str]) -> pa.RecordBatch:
        counts: Counter[str] = Counter()
        for chunk, n in chunks.items():
            for word in tokenizer.words(chunk):
                counts[word] += n
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
        )

    @releasing
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: Counter[str] = Counter()
        read = 0
        for batch in batches:
            for text in filter(None, batch.column("text").to_pylist()):
                chunks.update(unspaced(text))
                read += len(text)
                if read >= _COUNTED:
                    yield totals(chunks)
                    chunks.clear()
                    read = 0
        yield totals(chunks)

    words = docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return words.orderBy(F.desc("n"), "word").limit(most)


def encode_documents(docs: DataFrame, definition: str, lexicon_words: int = 200_000) -> DataFrame:
    """``docs`` with token ids and the text they decode to: row, ids, decoded.

    ``definition`` is the content of a tokenizer file.  ``row`` holds the columns of
    ``docs`` as a struct.  ids are those of the tokenizer without added special tokens;
    special tokens written in a text get their own ids.  Null and blank texts have no ids
    and decode to an empty text.  ``lexicon_words`` bounds the lexicon, not the words that
    can be encoded.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = load_tokenizer(definition)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [tokenizer.merge(word) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    entries = frequent_words(docs, tokenizer, lexicon_words).mapInArrow(merged, "word string, ids array<int>").toArrow()
    flat = compile_lexicon(
        {word.encode(): ids for word, ids in zip(*(column.to_pylist() for column in entries.columns), strict=True)}
    )
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".npy")
    with os.fdopen(handle, "wb") as out:
        np.save(out, flat)
    spark.sparkContext.addFile(path)
    encoder = LexiconEncoder(tokenizer, os.path.basename(path))

    @releasing
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("row")
            for start, texts in text_slices(column.field("text"), _SLICE):
                rows = column.slice(start, len(texts))
                ids, back = encoder.encode(texts)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([rows, lists, pa.array(back, pa.string())], ["row", "ids", "decoded"])

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    results = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return rows.mapInArrow(encoded, StructType([*rows.schema, *results]))
