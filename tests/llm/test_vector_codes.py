"""Vector codes against a plain search over all entries, on vectors made up for these tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ridelake.llm.vector_codes import NearestEntries, codebooks_digest, compress_vectors, with_label_errors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error int, part int"


def brute_codes(rows, parts=8, entries=16, rounds=6):
    """(vec_id, code, error) of all usable vectors, and the codebooks, with whole numbers only."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in sorted(kept)]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), j) for j, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for j, members in groups.items():
                book[j] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = [(i, [nearest(v[p], books[p]) for p in range(parts)]) for i, v in cut]
    return [(i, [j for _, j in best], sum(d for d, _ in best)) for i, best in found], books


@pytest.fixture(scope="module")
def rows():
    random.seed(8)
    vectors = [[random.gauss(i % 5 / 4, 0.2) for _ in range(24)] for i in range(150)]
    odd = [None, [], [math.nan] * 24, [math.inf, *[0.0] * 23], [None, *[0.5] * 23], [0.0] * 24, [-1e-9] * 24]
    ids = random.sample(range(1000), len(vectors) + len(odd))
    made = [(i, v, [None, 1, 2][i % 3], "c", 1, 2) for i, v in zip(ids, vectors + odd, strict=True)]
    return made + [(2000 + i, vectors[7], 1, "c", 1, 2) for i in range(80)]


def test_codes_match_a_search_over_all_entries(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    codes, books = compress_vectors(docs)
    expected, expected_books = brute_codes([(r["vec_id"], r["embedding"]) for r in docs.collect()])
    got = with_label_errors(codes).collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got) == expected
    assert [book.tolist() for book in books] == expected_books
    assert len(codebooks_digest(books)) == 64
    labels = {r["vec_id"]: r["label"] for r in got}
    for r in got:
        assert r["label_error"] == sum(error for i, _, error in expected if labels[i] == r["label"])


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(3, [1.0, 2.0, 3.0], 1, "c", 1, 2), (5, [0.0, 0.0], 1, "c", 1, 2)], SCHEMA)
    codes, books = compress_vectors(few)
    assert [tuple(r) for r in codes.collect()] == [(3, 1, [0] * 8, 0)]
    assert [len(book) for book in books] == [1] * 8
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert with_label_errors(codes).collect() == [] and books == []


@pytest.mark.parametrize("shift", [0, 3, 12])
def test_remembered_cells_never_hide_the_nearest_entry(shift):
    random_ = np.random.default_rng(1)
    entries = random_.integers(-500, 500, (20, 4))
    entries[3] = entries[9]
    near = NearestEntries(entries, shift)
    for _ in range(3):
        points = random_.integers(-900, 900, (400, 4))
        points[:20] = entries
        distances = ((points[:, None, :] - entries) ** 2).sum(axis=2)
        best, least = near(points)
        assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
