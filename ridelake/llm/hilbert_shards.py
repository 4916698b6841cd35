"""Documents in Hilbert order of their metadata, cut into shards of equal row counts.

Each dimension is cut into ranges that hold about equally many documents, so a document
becomes a cell of a grid.  The Hilbert curve runs through all cells and only ever moves to a
neighbour, so documents close on the curve are alike in every dimension.  Sorted by their place
on the curve, files and row groups cover narrow ranges of all dimensions at once, and a filter
on any of them skips most of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.common import small

#: Bits that monotonically_increasing_id keeps for the row within its partition.
_ROW_BITS = 33


def _in_turn(bits: list[int], dimensions: int) -> Column:
    """Every (bit, i) for the given bits and all dimensions, as an array of structs."""
    return F.array(*(F.struct(F.lit(bit).alias("bit"), F.lit(i).alias("i")) for bit in bits for i in range(dimensions)))


def hilbert_index(cell: Column, dimensions: int, bits: int) -> Column:
    """Place of a grid cell on the Hilbert curve.

    ``cell`` is an array of ``dimensions`` coordinates of ``bits`` bits each.  From the highest
    bit down, every coordinate either flips the lower bits of the first one or swaps its own
    with them.  All bits, taken in turn, are then the Gray code of the place.
    """

    def turned(x: Column, step: Column) -> Column:
        own, head = F.get(x, step["i"]), F.get(x, F.lit(0))
        high = F.call_function("shiftleft", F.lit(1), step["bit"])
        flips = own.bitwiseAND(high) != 0
        swapped = head.bitwiseXOR(own).bitwiseAND(high - 1)
        return F.transform(
            x,
            lambda value, i: F.when(flips, F.when(i == 0, value.bitwiseXOR(high - 1)).otherwise(value))
            .when((i == 0) | (i == step["i"]), value.bitwiseXOR(swapped))
            .otherwise(value),
        )

    def decoded(state: Column, step: Column) -> Column:
        bit = F.call_function("shiftright", F.get(state["x"], step["i"]), step["bit"]).bitwiseAND(F.lit(1))
        return F.struct(
            (state["place"] * 2 + state["place"].bitwiseAND(F.lit(1)).bitwiseXOR(bit)).alias("place"), state["x"].alias("x")
        )

    start = F.struct(
        F.lit(0).cast("bigint").alias("place"),
        F.aggregate(_in_turn(list(range(bits - 1, 0, -1)), dimensions), cell, turned).alias("x"),
    )
    return F.aggregate(_in_turn(list(range(bits - 1, -1, -1)), dimensions), start, decoded, lambda state: state["place"])


def _number(docs: DataFrame, name: str) -> Column:
    """A column's values as numbers in the same order; of texts, the first six bytes count."""
    kind = docs.schema[name].dataType
    value = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        head = F.substring(F.concat(value.cast("binary"), F.lit(b"\0" * 6)), 1, 6)
        value = F.conv(F.hex(head), 16, 10)
    elif isinstance(kind, (T.DateType, T.TimestampType)):
        value = F.unix_micros(value.cast("timestamp"))
    return value.cast("double")


def grid_cells(docs: DataFrame, dimensions: list[str], bits: int) -> Column:
    """Cell of each document: per dimension, which of ``2 ** bits`` equally full ranges it falls in.

    Nulls fall in the first range.  The limits of the ranges are approximate quantiles, the only
    thing that reaches the Spark driver.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    numbers = [_number(docs, name) for name in dimensions]
    limits = docs.agg(*(F.percentile_approx(n, shares).alias(f"d{i}") for i, n in enumerate(numbers))).first()
    return F.array(
        *(
            F.coalesce(sum(((n > limit).cast("int") for limit in cuts or []), F.lit(0)), F.lit(0))
            for n, cuts in zip(numbers, limits, strict=True)
        )
    )


def write_shards(
    docs: DataFrame, path: str, dimensions: list[str], key: str = "doc_id", shards: int = 16, bits: int = 4
) -> DataFrame:
    """Write documents in Hilbert order and cut the order into shards: (row, shard, slot).

    ``row`` holds the columns of ``docs``.  All documents stand in one order, by their place on
    the curve over ``dimensions``, then by ``key``.  Shards are runs of it whose row counts differ
    by one at most, and ``slot`` counts the rows of a shard from 0.  The files in ``path`` hold
    (at, row), sorted by ``at``; a shard is one range of ``at``, so reading it opens only its own
    files.

    Places are ranges of a shuffle, so no value, however frequent, has to fit in one task:
    documents of one cell are told apart by ``key`` and by a hash of the whole row.  Copies of a
    row are all kept.  Null keys and dimensions come first.  Without documents the result is empty.
    """
    if len(dimensions) * bits > 62:
        raise ValueError("dimensions times bits must not exceed 62")
    spark = docs.sparkSession
    place = hilbert_index(grid_cells(docs, dimensions, bits), len(dimensions), bits)
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"),
        place.alias("place"),
        F.col(f"`{key}`").alias("key"),
        F.xxhash64(*(F.col(f"`{name}`") for name in docs.columns)).alias("digest"),
    )
    order = ["place", "key", "digest"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.select(F.monotonically_increasing_id().alias("at"), "row").write.parquet(path)

    written = spark.read.schema(T.StructType([T.StructField("at", T.LongType()), rows.schema["row"]])).parquet(path)
    part = F.call_function("shiftright", F.col("at"), F.lit(_ROW_BITS))
    sizes = written.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    # One row per shuffle partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.sum("rows").over(Window.partitionBy()).alias("total")
    )
    position = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        written.withColumn("part", part)
        .join(small(starts), "part")
        .select("row", position.alias("position"), "total")
        .withColumn("shard", F.expr(f"position * {shards} div total").cast("int"))
        .select("row", "shard", F.expr(f"position - (shard * total + {shards - 1}) div {shards}").alias("slot"))
    )
