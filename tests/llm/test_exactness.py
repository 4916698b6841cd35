"""Rare characters and patterned words, where a shortcut would give another result."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from ridelake.llm import url_trees
from ridelake.llm.lexicon_bpe import load_tokenizer
from ridelake.llm.phrase_dedup import strip_repeated_passages, word_hashes
from ridelake.llm.ppm_language import identify_languages

SCHEMA = "doc_id bigint, text string, lang string"


def test_every_character_splits_as_in_the_tokenizer_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    ours, library = load_tokenizer(definition), Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    texts = [f"a{chr(c)}b{chr(c)}" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [text for text in texts if len(text.split()) == 1]
    for text, known in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert [i for word in ours.words(text) for i in ours.merge(word)] == known.ids, ascii(text)


def test_texts_of_number_signs_have_no_language(spark):
    texts = ["½ ² ³", "① ② Ⅷ", "12 _ ,", "", None, "ª", "the river 2"]
    examples = spark.createDataFrame([(i, "the river and the stone", "en") for i in range(4)], SCHEMA)
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, examples).collect()}
    assert [found[i] for i in range(len(texts))] == ["und"] * 5 + ["en", "en"]


def _morse(n: int, swap: bool) -> str:
    """The Thue-Morse word, whose two forms many polynomial hashes cannot tell apart."""
    return "".join("ab"[(i.bit_count() + swap) % 2] for i in range(n))


def test_patterned_words_are_told_apart(spark):
    one, other = _morse(4096, False), _morse(4096, True)
    words = [one, other, *(("a" * n) for n in range(1, 18)), *(("a" * n + "\0") for n in range(1, 18))]
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    hashes = word_hashes("\n".join(words).encode(), ends - [len(word) for word in words], ends)
    assert all(len(set(half.tolist())) == len(words) for half in hashes)
    rest = " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"{one} {rest}", "en"), (2, f"{other} {rest}", "en"), (3, f"{one} {rest}", "en")], SCHEMA)
    removed = strip_repeated_passages(docs).select("row.doc_id", "n_removed").collect()
    assert sorted(map(tuple, removed)) == [(1, 0), (2, 0), (3, 20)]


def test_blocked_shares_count_every_example(spark):
    urls = [("http://a.b.net/1", "a.b.net", 1.0), ("http://b.net/2", "b.net", 0.0), ("http://net/3", "net", 1.0), ("", "", 0.0)]
    rows = spark.createDataFrame(urls * 3, "url string, host string, label double")
    got = {r["end"]: (r["n"], r["blocked"]) for r in url_trees.count_blocked(rows).collect()}
    assert got == {"net": (9, 6.0), "b.net": (6, 3.0), "": (3, 0.0)}
