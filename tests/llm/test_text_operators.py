"""Operators on small documents made up for these tests, against brute force and the tokenizer libraries."""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ridelake.llm import (
    lexicon_bpe,
    license_rules,
    outlier_rules,
    phrase_dedup,
    ppm_language,
    quality_classifier,
    simhash_ball,
    template_decontamination,
    training_order,
    url_trees,
)
from ridelake.session import shared_root

SCHEMA = "doc_id bigint, text string, lang string, source string, block int, row string, kept string"
QUESTION = "Alice has 12 apples and gives Bob 5 of them. How many apples does Alice have left after that day?"


def _texts():
    random.seed(3)
    words = ["river", "stone", "Lamp,", "green", "walks", "of", "the", "slowly", "house.", "moon", "tree", "café"]
    prose = [" ".join(random.choices(words, k=random.choice([3, 60, 90, 140]))) for _ in range(40)]
    passage = " ".join(f"shared{i}" for i in range(55))
    return [
        *prose,
        prose[1],
        prose[2] + " changed",
        f"{prose[3]} {passage} {prose[4]}",
        f"{prose[5]} {passage}",
        f"{passage}\n{passage}",
        None,
        "",
        " \n\t ",
        "x " * 30_000,
        "##### $$$$ %%%% " * 60,
        f"{prose[6]}\n{QUESTION}",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 1, "r", "k") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[1], (None, "no id here", None, None, 1, "r", "k")], SCHEMA).cache()


def _brute_strip(rows, window):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            gone |= set(range(i, i + window)) if key in seen else set()
            seen.add(key)
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes", [500, 1 << 22])
def test_repeated_passages_match_brute_force(docs, block_bytes):
    got = phrase_dedup.strip_repeated_passages(docs, block_bytes=block_bytes).select("row.doc_id", "n_words", "n_removed", "kept")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, got.collect()), key=repr) == _brute_strip(rows, 20)


def _brute_print(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(docs):
    rows = [(r["doc_id"], _brute_print(r["text"])) for r in docs.where("doc_id IS NOT NULL").collect()]
    group = {doc_id: doc_id for doc_id, _ in rows}
    for _ in rows:
        for a, x in rows:
            for b, y in rows:
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[b] for a, x in rows for b, y in rows if (x ^ y).bit_count() <= 2):
            break
    got = simhash_ball.near_duplicate_groups(docs).where("doc_id IS NOT NULL").collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{x:016x}", group[i]) for i, x in rows)
    kept = simhash_ball.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(group.values()))


def test_rows_are_kept_by_their_own_text(spark):
    one, two, three = (" ".join(random.Random(i).choices("river stone lamp green moon tree".split(), k=60)) for i in range(3))
    rows = [(1, one), (2, one), (2, two), (2, two), (None, three), (None, three), (None, two)]
    kept = simhash_ball.keep_first_of_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, one), (2, two), (None, three)], key=repr)


def test_encoding_equals_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        got = lexicon_bpe.encode_documents(docs, file.read(), lexicon_words=20).collect()
    assert len(got) == docs.count()
    for row in got:
        ids = known.encode(row["row"]["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_training_order_round_trip(docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="utf-8") as file:
        ranks = file.read()
    table = training_order.write_training_order(docs, ranks, str(tmp_path / "order"), length=64, shard_sequences=16)
    rows = table.collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert all(r["shard"] == r["slot"] // 16 and len(r["tokens"]) == 128 for r in rows)
    parts = sorted((r["part"], bytes(r["tokens"])) for r in rows if r["doc_id"] == 3)
    ids = np.frombuffer(b"".join(tokens for _, tokens in parts), "<u2")
    encoding = training_order.load_encoding(ranks)
    assert encoding.decode(ids[ids < encoding.n_vocab].tolist()) == _texts()[3]
    assert training_order.from_slot(table, 20, 16).count() == len(rows) - 20
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.where("text <> ''").collect()}
    for row in rows:
        shard, place = training_order.record_place(row["slot"], 64, 16)
        (file,) = (tmp_path / "order" / "shards" / f"shard={shard}").glob("part-*")
        with open(file, "rb") as records:
            records.seek(place)
            assert records.read(128) == bytes(row["tokens"])


def test_training_order_of_no_text(docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="utf-8") as file:
        table = training_order.write_training_order(docs.where("text IS NULL"), file.read(), str(tmp_path / "order"))
    assert table.count() == 0 and table.columns == ["slot", "doc_id", "part", "n_tokens", "tokens", "shard"]


def test_training_order_leaves_only_its_shards(spark, docs, tmp_path):
    def held():
        """Shuffle files, and Parquet files in the shared folder."""
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        shuffled = {file for folder in blocks.localDirs() for file in Path(str(folder)).rglob("shuffle_*.data")}
        return shuffled | set(Path(shared_root(spark).removeprefix("file:")).rglob("*.parquet"))

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="utf-8") as file:
        ranks = file.read()
    docs.count()
    before = held()
    table = training_order.write_training_order(docs, ranks, str(tmp_path / "order"), length=64, shard_sequences=16)
    for _ in range(100):  # Spark removes shuffle files in the background
        if held() <= before:
            break
        time.sleep(0.1)
    assert held() <= before
    assert [folder.name for folder in (tmp_path / "order").iterdir()] == ["shards"]
    assert table.count() > 16
    with pytest.raises(FileExistsError):
        training_order.write_training_order(docs, ranks, str(tmp_path / "order"))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100, 4097])
def test_slots_are_a_permutation(size):
    order = training_order.SlotPermutation(size, key=9)
    slots = order.slots(np.arange(size))
    assert sorted(slots.tolist()) == list(range(size)) and (order.numbers(slots) == np.arange(size)).all()


def test_changed_questions_are_found_and_inconsistent_ones_not(spark, docs):
    fares = "Then Ann pays 12 coins for the ride and Tim pays 12 coins for the boat while we pay 12 coins more"
    bench = spark.createDataFrame([(7, QUESTION), (8, None), (9, ""), (10, fares)], "item_id bigint, text string")
    changed = QUESTION.replace("12", "31").replace("Bob", "Tom")
    mixed = "Alice has 5 apples and gives Bob 5 of them. How many apples does Alice have left after that day?"
    shape = "Then Bea pays 31 coins for the ride and Bea pays 47 coins for the boat while we pay 58 coins more"
    asked = [(100, changed), (101, mixed), (102, shape), (103, fares.replace("12", "31").replace("Tim", "Ann"))]
    asked = spark.createDataFrame(asked, "doc_id bigint, text string")
    found = template_decontamination.find_benchmark_questions(docs.select("doc_id", "text").union(asked), bench).collect()
    # One value that clashes (101) leaves the rest of a copy found; a text whose values all clash (102) is none.
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(len(_texts()) - 1, 7), (100, 7), (101, 7), (103, 10)}
    assert template_decontamination.without_benchmark_questions(docs, bench).count() == docs.count() - 1


@pytest.mark.parametrize("copied", [str.lower, str.upper, lambda text: text.replace(".", "").replace(",", "")])
def test_questions_are_found_in_other_case_and_without_punctuation(copied):
    asked = [QUESTION, "On May 3, Ann Lee, Bob Ray, and Tim Fox met Eve Orr. In Rome, Ann paid 1,200 euros."]
    items = template_decontamination.Templates(asked, 8)
    found = template_decontamination.Questions([0, 1], items, 8, 0.5, 20).found([copied(text) for text in asked])
    assert [(doc, item, changed) for doc, item, _, changed in found] == [(0, 0, 0), (1, 1, 0)]


def test_short_items_number_rows_and_long_passages_are_found(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(250)]
    asked = ["What is the capital of France?", "Add 3 4 5 6 7 8 9 10 11 12 13 14", " ".join(words), "..."]
    bench = spark.createDataFrame(list(enumerate(asked)), "item_id bigint, text string")
    texts = [f"Quiz: {asked[0]} Paris.", f"So: {asked[1]}.", " ".join(["Then", *words[90:190], "end"]), "What is the capital of Spain?"]
    texts += ["the capital of France", " ".join(words[:15]), "..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = template_decontamination.find_benchmark_questions(docs, bench).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 6, 0), (1, 1, 13, 0), (2, 2, 100, 0)]


def test_licenses_in_wrapped_text(spark):
    grant, notice, warranty = (license_rules.SENTENCES[k] for k in ("mit-grant", "mit-notice", "mit-warranty"))
    wrapped = f"Intro.\n{grant}:\n\n{notice}.\n\n{warranty}.".replace("Software", "Software\n")
    rows = [(1, wrapped), (2, "Text\nReleased under the MIT License."), (3, "We released under the MIT License plans."), (4, None)]
    got = license_rules.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(1, "MIT"), (2, "MIT")]


@pytest.mark.parametrize(
    ("text", "stated"),
    [
        ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, "
         "REPRODUCTION, AND DISTRIBUTION\n\n1. Definitions.", ["Apache-2.0"]),
        ("GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc. "
         "<https://fsf.org/>\nEveryone is permitted to copy and distribute verbatim copies\nof this license document, but "
         "changing it is not allowed.\n", ["AGPL-3.0-only"]),
        ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General "
         "Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) "
         "any later version.", ["LGPL-2.1-or-later"]),
        ("<one line to give the program's name and a brief idea of what it does.>\nCopyright (C) <year>  <name of author>\n\n"
         "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
         "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
         "later version.", []),
        ("This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
         "which is available at https://www.eclipse.org/legal/epl-2.0/", ["EPL-2.0"]),
        ("To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to this work.",
         ["CC0-1.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.", ["CC-BY-NC-3.0"]),
        ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nx = 1\n# SPDX-License-Identifier: GPL-2.0+ */", ["(MIT OR Apache-2.0)", "GPL-2.0+"]),
    ],
)
def test_stated_licenses(text, stated):
    rules = license_rules.SentenceRules(license_rules.SENTENCES, license_rules.RULES, 12)
    assert [entry[0] for entry in rules.licenses(text)] == stated


def test_holder_names_in_license_texts():
    rules = license_rules.SentenceRules(license_rules.SENTENCES, license_rules.RULES, 12)
    parts = [license_rules.SENTENCES[f"bsd-{part}"] for part in ("grant", "source", "binary", "names")]
    assert [entry[0] for entry in rules.licenses(".\n".join(parts[:3]))] == ["BSD-2-Clause"]
    assert [entry[0] for entry in rules.licenses(".\n".join(parts).format("Google Inc.", "its"))] == ["BSD-3-Clause"]


def test_quality_rules_keep_prose_and_reject_symbols(docs):
    judged = {r["doc_id"]: r for r in outlier_rules.judge_documents(docs, min_group=10).collect()}
    texts = _texts()
    assert judged[len(texts) - 3]["base_failed"] and not judged[len(texts) - 2]["kept"]
    prose = [r for i, r in judged.items() if i is not None and i < 40 and not r["base_failed"]]
    assert prose and all(r["kept"] for r in prose)
    assert outlier_rules.keep_regular_documents(docs).columns == docs.columns


def test_small_groups_are_judged_by_their_own_documents(spark):
    words = [a + b for a in ("river", "stone", "lamp", "moon") for b in ("bank", "light", "s", "side", "way", "work")]
    texts = [" ".join(random.Random(i).choices(words, k=80)) for i in range(300)]
    rows = [(i, text.upper() if i < 40 else text, "en", "signs" if i < 40 else f"books{i % 2}") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert outlier_rules.keep_regular_documents(docs).where("source = 'signs'").count() >= 38


def test_quality_scores_separate_held_out_labels(spark, docs):
    good = [(i, " ".join(random.Random(i).choices("the river runs past old green stones".split(), k=80)), 1) for i in range(60)]
    bad = [(100 + i, " ".join(random.Random(i).choices("BUY!! NOW!! $$$ FREE!! ###".split(), k=80)), 0) for i in range(60)]
    frame = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    scored = quality_classifier.score_quality(frame, frame.where("doc_id % 4 <> 0")).collect()
    assert all(r["predicted"] == (r["doc_id"] < 100) for r in scored)
    empty = quality_classifier.score_quality(docs, frame.limit(0)).collect()
    assert len(empty) == docs.count() and {r["score"] for r in empty} == {0.5}


def test_languages_of_held_out_texts(spark, docs):
    sample = {"en": "the house and the river with their old stones", "de": "das haus und der fluss mit ihren alten steinen"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 7)), lang) for i in range(30) for lang, t in sample.items()]
    frame = spark.createDataFrame([*rows, (99, "123 !", "en"), (98, None, "de")], "doc_id bigint, text string, lang string")
    got = ppm_language.identify_languages(frame, frame.where("doc_id < 20")).collect()
    want = [(i, lang) for i, _, lang in rows] + [(99, "und"), (98, "und")]
    assert sorted((r["doc_id"], r["lang_pred"]) for r in got) == sorted(want)
    assert {r["lang_pred"] for r in ppm_language.identify_languages(docs, frame.limit(0)).collect()} == {"und"}


def test_context_codes_are_probabilities():
    grams, _ = ppm_language._grams([b"abracadabra", b"abba"], 2)
    tree = ppm_language.ContextTree(*np.unique(grams, return_counts=True), 2)
    for context in (b"ab", b"zz", b"ra"):
        codes = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], np.uint64)
        assert np.exp2(-tree.bits(codes)).sum() == pytest.approx(1)


def test_url_rules_and_learned_verdicts(spark):
    urls = [f"https://a{i}.example.com/{'en' if i % 2 else 'fr'}/{i}" for i in range(40)]
    odd = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/1?x=1", "http://x.net/es", "http://x.org"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id bigint, url string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    got = {r["page_id"]: r for r in url_trees.filter_urls(pages, rules, trees=2).collect()}
    assert all(got[i]["verdict"] == ("block" if i % 2 else "allow") for i in range(40))
    assert (got[43]["host"], got[43]["path"], got[43]["rule"]) == ("www.example.com", "/en/1", "www.example.com/en/")
    assert [got[i]["rule"] for i in (40, 41, 42, 44, 45)] == [None] * 5
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert phrase_dedup.without_repeated_passages(none).count() == 0
    assert simhash_ball.near_duplicate_groups(none).count() == 0
    assert outlier_rules.keep_regular_documents(none).count() == 0
    assert license_rules.scan_licenses(none).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        assert lexicon_bpe.encode_documents(none, file.read()).count() == 0
