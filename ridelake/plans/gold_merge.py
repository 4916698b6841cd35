"""Incremental full-history hourly KPIs.

The stored table keeps, per (hour, market), the mergeable parts of each
measure: row count and the sum and count of non-null durations, distances
and fares.  A batch of new messages is parsed, reduced to the same parts for
the (hour, market) keys it touches, and added to the stored parts of those
keys only; untouched keys are carried over unchanged.  Means are derived on
read, so they equal a full recomputation (up to floating-point summation
order), and a NaN fare keeps the mean NaN.

Each merge publishes a new table version atomically together with the list of
applied batch ids, and a batch whose id is already applied is skipped, so a
re-run batch is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import hour_of
from ridelake.functions.schemas import GOLD_COLUMNS
from ridelake.operators.messages import parse_trip_fields
from ridelake.sources.tables import commit_table, current_location, read_table

PARTS_SCHEMA = (
    "hour timestamp, market string, trips bigint, dur_sum double, dur_n bigint, "
    "dist_sum double, dist_n bigint, fare_sum double, fare_n bigint"
)


def kpi_parts(trips: DataFrame) -> DataFrame:
    """Mergeable hourly KPI parts of trip rows."""
    return trips.groupBy(hour_of("ts").alias("hour"), F.col("market")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("duration_sec").cast("double")).alias("dur_sum"),
        F.count("duration_sec").alias("dur_n"),
        F.sum("distance_km").alias("dist_sum"),
        F.count("distance_km").alias("dist_n"),
        F.sum("fare").alias("fare_sum"),
        F.count("fare").alias("fare_n"),
    )


def _add(parts: DataFrame) -> DataFrame:
    return parts.groupBy("hour", "market").agg(
        F.sum("trips").alias("trips"),
        F.sum("dur_sum").alias("dur_sum"),
        F.sum("dur_n").alias("dur_n"),
        F.sum("dist_sum").alias("dist_sum"),
        F.sum("dist_n").alias("dist_n"),
        F.sum("fare_sum").alias("fare_sum"),
        F.sum("fare_n").alias("fare_n"),
    )


def kpis_from_parts(parts: DataFrame) -> DataFrame:
    def mean(s: str, n: str):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    return parts.select(
        "hour",
        "market",
        F.col("trips").cast("bigint").alias("trips"),
        mean("dur_sum", "dur_n").alias("avg_duration_sec"),
        mean("dist_sum", "dist_n").alias("avg_distance_km"),
        mean("fare_sum", "fare_n").alias("avg_fare"),
    ).select(*GOLD_COLUMNS)


def _publish(spark: SparkSession, table_root: str, parts: DataFrame, batches: list[str]) -> None:
    import time
    import uuid

    location = f"{table_root.rstrip('/')}/_versions/{time.time_ns():020d}-{uuid.uuid4().hex}"
    parts.write.parquet(f"{location}/parts")
    spark.createDataFrame([(b,) for b in batches], "batch_id string").write.parquet(f"{location}/batches")
    commit_table(spark, table_root, location)


def _current(spark: SparkSession, table_root: str) -> tuple[DataFrame | None, list[str]]:
    location = current_location(spark, table_root)
    if location is None:
        return None, []
    parts = read_table(spark, f"{location}/parts", PARTS_SCHEMA)
    batches = [r["batch_id"] for r in read_table(spark, f"{location}/batches", "batch_id string").collect()]
    return parts, batches


def initialize(trips: DataFrame, table_root: str) -> None:
    """Create the table from full-history trips (e.g. bronze)."""
    _publish(trips.sparkSession, table_root, kpi_parts(trips), [])


def merge_messages(messages: DataFrame, batch_id: str, table_root: str) -> bool:
    """Merge one batch of raw messages; returns False when the batch was already applied."""
    spark = messages.sparkSession
    parts, applied = _current(spark, table_root)
    if batch_id in applied:
        return False
    fresh = kpi_parts(parse_trip_fields(messages))
    if parts is None:
        merged = fresh
    else:
        keys = fresh.select("hour", "market")
        same_key = parts["hour"].eqNullSafe(keys["hour"]) & parts["market"].eqNullSafe(keys["market"])
        touched = parts.join(keys, same_key, "left_semi")
        kept = parts.join(keys, same_key, "left_anti")
        merged = kept.unionByName(_add(touched.unionByName(fresh)))
    _publish(spark, table_root, merged, applied + [batch_id])
    return True


def read_kpis(spark: SparkSession, table_root: str) -> DataFrame:
    parts, _ = _current(spark, table_root)
    if parts is None:
        return spark.createDataFrame([], PARTS_SCHEMA).transform(kpis_from_parts)
    return kpis_from_parts(parts)
