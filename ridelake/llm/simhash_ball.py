"""Near-duplicate groups by SimHash with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 * r`` bits share at least one value
within ``r`` bits of both.  Every distinct fingerprint therefore emits all values
within ``r`` bits of itself, the values are shuffled, and fingerprints that meet
on a value are candidates.  No fingerprint outside the allowed distance is missed
and no bucket can hold more distinct fingerprints than a ball has values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridelake.llm.common import text_bytes, written
from ridelake.llm.components import connected_components
from ridelake.session import ship_package

#: Hashes whose bits are unpacked at once, so that long texts need no more memory.
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased.  A text with fewer than ``shingle`` words is one
    shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), "<u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SLICE):
        octets = hashes[at : at + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [fingerprint(text, shingle) for text in text_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "bits"])


def ball_masks(radius: int) -> list[int]:
    """Signed 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(64), size)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links between distinct fingerprints (bits, node) at ``max_distance`` bits or fewer: (high, low).

    Fingerprints that meet on a value are linked to the smallest node there.  For an
    even distance all that meet are within it of each other; for an odd one the
    distance check drops some of those links, so each meeting pair is compared instead
    (a value meets at most as many distinct fingerprints as a ball has values).
    """
    radius = (max_distance + 1) // 2
    masks = F.array(*map(F.lit, ball_masks(radius)))
    variants = distinct.withColumn("value", F.explode(F.transform(masks, lambda m: F.col("bits").bitwiseXOR(m))))
    if max_distance % 2:
        left, right = variants.alias("l"), variants.alias("r")
        pairs = left.join(right, F.expr("l.value = r.value AND l.node > r.node")).selectExpr(
            "l.node AS high", "r.node AS low", "l.bits AS bits", "r.bits AS other"
        )
    else:
        first = F.min(F.struct("node", "bits")).over(Window.partitionBy("value"))
        pairs = variants.withColumn("first", first).selectExpr(
            "node AS high", "first.node AS low", "bits", "first.bits AS other"
        )
    close = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_distance
    return pairs.where("high <> low").where(close).select("high", "low").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    ``docs`` needs doc_id and text; other columns are ignored.  Documents are
    linked when their fingerprints differ in ``max_distance`` bits or fewer, and
    component_id is the smallest doc_id reachable over links, the document's own
    included.  Null and blank texts have fingerprint zero and are linked like any
    other.  Repeated rows are returned as often as they come.  A row without doc_id
    gets the group of its fingerprint, which is null if no row there has a doc_id.

    Equal fingerprints become one node before anything else, so a large group of
    copies costs one row in the search.
    """
    ship_package(docs.sparkSession)
    prints = docs.select("doc_id", "text").mapInArrow(
        partial(_fingerprints, shingle=shingle), "doc_id bigint, bits bigint"
    )
    prints = written(prints, "simhash-fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = connected_components(linked_fingerprints(distinct.where("node IS NOT NULL"), max_distance))
    named = distinct.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without their near duplicates: of each group, the row with the smallest doc_id stays.

    Columns are those of ``docs``.  Every row is judged by its own text, so different texts
    under one doc_id all stay, and near copies without a doc_id are dropped like others.
    Rows with a doc_id come before rows without; among equals, fingerprint and text decide.
    """
    ship_package(docs.sparkSession)
    # Plain columns that are never null, so that one exchange serves the join and the last step.
    key = {"unnamed": F.col("doc_id").isNull(), "id": F.coalesce("doc_id", F.lit(0)), "digest": F.xxhash64("text")}
    keys = [value.alias(name) for name, value in key.items()]
    prints = docs.select(F.struct(*keys).alias("doc_id"), "text").mapInArrow(
        partial(_fingerprints, shingle=shingle),
        "doc_id struct<unnamed: boolean, id: bigint, digest: bigint>, bits bigint",
    )
    order = F.struct("doc_id.unnamed", "doc_id.id", "bits", "doc_id.digest")
    firsts = written(prints.groupBy("bits").agg(F.min(order).alias("first")), "simhash-firsts")
    groups = connected_components(linked_fingerprints(firsts.select("bits", F.col("bits").alias("node")), max_distance))
    named = firsts.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    kept = named.groupBy(F.coalesce("component", "bits")).agg(F.min("first").alias("first")).select("first.*")
    rows = docs.select(F.struct(*docs.columns).alias("row"), *keys)
    return rows.join(kept, list(key), "left_semi").dropDuplicates(list(key)).select("row.*")
