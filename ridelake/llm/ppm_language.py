"""Language identification by prediction by partial matching.

Every language gets a tree of byte contexts with symbol counts.  A text is coded under
each language: the longest known context predicts the next byte, and an escape hands over
to the next shorter one, without the bytes the longer one already offered (method C with
exclusion).  Counts stay as trained, so the code length of a byte depends only on the
bytes before it, and equal byte strings cost the same everywhere.  The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import text_bytes
from ridelake.session import ship_package

#: Bytes coded at once.
_SLICE = 1 << 20


def _grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its ``order`` predecessors as one integer, and the text it belongs to.

    Texts are read as if ``order`` line feeds stood before them.
    """
    lead = b"\n" * order
    data = np.frombuffer(lead + lead.join(texts), np.uint8).astype(np.uint64)
    n = len(data) - order
    grams = np.zeros(n, np.uint64)
    for i in range(order + 1):
        grams = (grams << np.uint64(8)) | data[i : i + n]
    lengths = np.array([len(text) for text in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    # Line feeds between texts are not coded.
    return grams[np.arange(len(owner)) + order * owner], owner


def _part(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each integer."""
    return grams & np.uint64((1 << (8 * size)) - 1)


@dataclass
class _Level:
    """Contexts of one length: their counts, and those of the symbols seen after them."""

    symbols: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    #: Count that the symbols of a context have in its shorter context.
    shadow: np.ndarray


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class ContextTree:
    """Byte contexts of one language, up to ``order`` bytes long."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_Level] = []
        for size in range(order + 1):
            symbols, where = np.unique(_part(grams, size + 1), return_inverse=True)
            seen = np.bincount(where, counts)
            contexts, first, distinct = np.unique(symbols >> np.uint64(8), return_index=True, return_counts=True)
            if size:
                below = self.levels[-1]
                shorter = below.counts[_find(below.symbols, _part(symbols, size))[0]]
            else:
                shorter = np.zeros(len(symbols))
            self.levels.append(
                _Level(symbols, seen, contexts, np.add.reduceat(seen, first), distinct, np.add.reduceat(shorter, first))
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each integer after the bytes before it."""
        cost = np.zeros(len(grams))
        open_ = np.ones(len(grams), bool)
        offered = np.zeros(len(grams))  # symbols the longer context already offered
        hidden = np.zeros(len(grams))  # and their count in this one
        for size in range(len(self.levels) - 1, -1, -1):
            level = self.levels[size]
            context, known = _find(level.contexts, _part(grams >> np.uint64(8), size))
            symbol, hit = _find(level.symbols, _part(grams, size + 1))
            escapes = level.distinct[context] - offered
            mass = level.total[context] - hidden + escapes
            coded = open_ & known & hit
            escaped = open_ & known & ~hit & (escapes > 0)
            cost[coded] -= np.log2(level.counts[symbol][coded] / mass[coded])
            cost[escaped] -= np.log2(escapes[escaped] / mass[escaped])
            open_ &= ~hit
            offered = np.where(known, level.distinct[context], offered)
            hidden = np.where(known, level.shadow[context], hidden)
        cost[open_] += np.log2(np.maximum(256 - offered[open_], 1))
        return cost


def code_lengths(texts: list[bytes], trees: list[ContextTree], order: int) -> np.ndarray:
    """Bits of each text under each tree."""
    total = np.zeros((len(texts), len(trees)))
    at = 0
    while at < len(texts):
        until, size = at, 0
        while until < len(texts) and (until == at or size + len(texts[until]) <= _SLICE):
            size += len(texts[until])
            until += 1
        grams, owner = _grams(texts[at:until], order)
        for start in range(0, len(grams), _SLICE):
            distinct, where = np.unique(grams[start : start + _SLICE], return_inverse=True)
            for i, tree in enumerate(trees):
                total[at:until, i] += np.bincount(
                    owner[start : start + _SLICE], tree.bits(distinct)[where], until - at
                )
        at = until
    return total


def fit_context_trees(
    examples: DataFrame, order: int = 3, documents_per_language: int = 2000
) -> dict[str, ContextTree]:
    """One context tree per language of ``examples`` (doc_id, text, lang).

    About ``documents_per_language`` documents of each language are read, picked by a
    hash of doc_id; languages with fewer are read whole.  Only counts of byte strings of
    that sample reach the Spark driver.
    """
    sizes = {row["lang"]: row["count"] for row in examples.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents_per_language / n))))
    picked = examples.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = text_bytes(batch.column("text")), batch.column("lang").to_pylist()
            for lang in set(langs):
                grams, _ = _grams([text for text, of in zip(texts, langs, strict=True) if of == lang], order)
                values, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(values)), pa.array(values.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

    rows = picked.select("text", "lang").mapInArrow(counted, "lang string, gram bigint, n bigint")
    counts = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return {
        lang: ContextTree(part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy(float), order)
        for lang, part in counts.groupby("lang")
    }


def identify_languages(
    docs: DataFrame, examples: DataFrame, order: int = 3, documents_per_language: int = 2000
) -> DataFrame:
    """Language of every document: (doc_id, lang_pred, score).

    ``examples`` has doc_id, text and a lang; rows without text or lang are ignored.
    lang_pred is the language under which the text has the shortest code, the first by
    name among equals, and score its share of the probability (0 to 1).  Texts that are
    null or hold no letter get ``und`` with score 0, as does everything when there are no
    examples.
    """
    if not 0 <= order <= 7:
        raise ValueError("order must be between 0 and 7")
    ship_package(docs.sparkSession)
    trees = fit_context_trees(
        examples.where("lang IS NOT NULL AND text <> ''").select("doc_id", "text", "lang"), order, documents_per_language
    )
    names = sorted(trees)
    model = docs.sparkSession.sparkContext.broadcast([trees[name] for name in names])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            lettered = [bool(names) and any(map(str.isalpha, text.decode("utf-8", "ignore"))) for text in texts]
            langs, scores = ["und"] * len(texts), np.zeros(len(texts))
            if any(lettered):
                bits = code_lengths(texts, model.value, order)
                best = bits.argmin(axis=1)
                odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                langs = [names[i] if ok else "und" for i, ok in zip(best, lettered, strict=True)]
                scores = np.where(lettered, 1 / odds, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(judged, "doc_id bigint, lang_pred string, score double")
