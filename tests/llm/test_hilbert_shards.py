"""Sharding by Hilbert order: the curve's own properties, and whole, even shards."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from ridelake.llm.hilbert_shards import hilbert_index, write_shards
from ridelake.session import new_run_folder

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string, slot int, at int, `odd.name` int"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_once_and_moves_to_neighbours(spark, dimensions, bits):
    cells = list(product(range(2**bits), repeat=dimensions))
    df = spark.createDataFrame([(list(cell),) for cell in cells], "cell array<int>")
    rows = df.select("cell", hilbert_index(F.col("cell"), dimensions, bits).alias("place")).collect()
    path = [row["cell"] for row in sorted(rows, key=lambda row: row["place"])]
    assert sorted(row["place"] for row in rows) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y, strict=True)) == 1 for x, y in zip(path, path[1:], strict=False))


@pytest.mark.parametrize("n", [0, 5, 403])
def test_shards_hold_every_row_and_equal_counts(spark, n):
    made = [(i if i % 50 else None, "t" * (i % 37), ["en", "de", None][i % 3], f"s{i % 7}", "x", 1, 2, i) for i in range(n)]
    copies = [(1, "copy", "en", "s1", "x", 1, 2, 0)] * (n // 2)  # Copies of one row, a third of all.
    docs = spark.createDataFrame(made + copies, SCHEMA)
    path = new_run_folder(spark, "shard-test")
    got = write_shards(docs, path, ["lang", "source", "doc_id", "odd.name"]).collect()
    assert Counter(tuple(r["row"]) for r in got) == Counter(made + copies)
    sizes = Counter(r["shard"] for r in got)
    if n:
        assert max(sizes.values()) - min(sizes[i] for i in range(16)) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(size))


def test_shards_cover_narrow_ranges(spark):
    docs = spark.range(4096).select(
        F.col("id").alias("doc_id"), (F.col("id") % 64).alias("x"), F.floor(F.col("id") / 64).alias("y")
    )
    placed = write_shards(docs, new_run_folder(spark, "shard-test"), ["x", "y"])
    ranges = placed.groupBy("shard").agg(*(F.expr(f"max(row.{c}) - min(row.{c}) + 1").alias(c) for c in "xy")).collect()
    assert len(ranges) == 16 and all(r["x"] <= 32 and r["y"] <= 32 for r in ranges)
