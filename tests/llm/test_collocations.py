"""Strong phrases against a brute-force count, on documents made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelake.llm import collocations
from ridelake.llm.collocations import compile_trie, find_collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int, words string, rank int"


def _texts():
    random.seed(5)
    words = ["new", "York", "city", "of", "the", "café", "a-b", "x\x0by", " ", "ice", "cream"]
    texts = [" ".join(random.choices(words, weights=range(11, 0, -1), k=90)).replace("the of", "the, of") for _ in range(30)]
    pairs = ["Los\tAngeles  is near San Diego bay!San Diego bay"] * 12
    return [*texts, *pairs, None, "", " \n\t .,", "same " * 20_000, "long" * 50_000, "San Diego\nbay"]


def brute_collocations(rows, most, min_count=10, max_words=3):
    """Every count in one dictionary per language."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        seen = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                seen.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        longer = Counter()
        for phrase, a in seen.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], a)
        scored = []
        for phrase, a in seen.items():
            if len(phrase) < 2 or a < min_count or (longer[phrase] >= min_count and 100 * longer[phrase] >= 50 * a):
                continue
            cuts = [(seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (left, right) = min((1_000_000 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("trie_bytes", [1 << 20, 0])
def test_phrases_match_brute_force(spark, trie_bytes):
    rows = [(i, text, ["en", "fr", None][i % 3], "p", 1, "w", 2) for i, text in enumerate(_texts())]
    docs = spark.createDataFrame([*rows, *rows[:3]], SCHEMA).repartition(3)
    got = sorted(map(tuple, find_collocations(docs, most=25, trie_bytes=trie_bytes).collect()))
    assert got == brute_collocations([(r["text"], r["lang"]) for r in docs.collect()], 25)
    assert {row[0] for row in got} == {"en", "fr", "und"}


def test_no_documents_have_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trie_accepts_its_phrases_only():
    random.seed(6)
    words = [f"w{i}".encode() for i in range(60)]
    phrases = {(random.choice(["en", "fr"]), b" ".join(random.choices(words, k=2))) for _ in range(900)}
    trie = compile_trie(*map(pa.array, zip(*sorted(phrases), strict=True)))
    symbols = np.array([trie.symbols.get(word, 0) for word in words])
    for lang in ("en", "fr"):
        firsts = trie.step(np.full(len(words), trie.roots[lang]), symbols)
        for word, state in zip(words, firsts, strict=True):
            ends = trie.step(np.full(len(words), state), symbols)
            assert [(lang, word + b" " + other) in phrases for other in words] == (ends > 0).tolist()


def test_numbered_phrases_are_spelled_out():
    trie = compile_trie(pa.array(["en", "fr", "en"]), pa.array([b"ice cream", b"ice cream", b"cream tea"]))
    ice, cream, tea = (np.array([trie.symbols[word]]) for word in (b"ice", b"cream", b"tea"))
    ends = [trie.step(trie.step(np.array([trie.roots[lang]]), ice), cream) for lang in ("en", "fr")]
    langs, phrases = trie.spelled(np.concatenate([trie.numbers(end, tea) for end in ends]), 3)
    assert (langs.to_pylist(), phrases.to_pylist()) == (["en", "fr"], [b"ice cream tea"] * 2)


def test_tasks_take_in_a_few_megabytes_at_once(spark, monkeypatch):
    text = F.repeat(F.lit("ice cream. "), F.lit(100_000))
    docs = spark.range(0, 30, 1, 1).select(text.alias("text"), F.lit("en").alias("lang"))
    largest, written = [], collocations.written

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes])})

    def noted(df, name):
        largest.append(docs.mapInArrow(sizes, "size bigint").agg(F.max("size")).first()[0])
        return written(df, name)

    monkeypatch.setattr(collocations, "written", noted)
    (best,) = find_collocations(docs).collect()
    assert (best["phrase"], best["a"]) == ("ice cream", 3_000_000)
    assert len(largest) == 3 and max(largest) < 12_000_000
