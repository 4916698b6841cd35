"""The keyed latest-version trip table, merged batch by batch.

Trips lie in buckets by a hash of their id, and a merge rewrites only the buckets that its batch
touches.  The positions of the merged messages are added to a second table in the same commit, so
merging a batch again finds all of its messages applied and leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.messages import (
    POSITION_COLUMNS,
    TRIP_STATE_COLUMNS,
    latest_versions,
    trip_latest_state,
)
from ridelake.sources.store import LakeStore

TRIPS, APPLIED, BUCKETS = "trips", "applied", "buckets"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("trip_id"), F.lit(buckets)).cast("int").alias("bucket")


def merge_batch(batch: DataFrame, table_root: str, buckets: int = 32) -> None:
    """Merge one batch of raw messages into the table at ``table_root``.

    The first merge sets the number of buckets; choose it so that one holds a few hundred
    megabytes.
    """
    store = LakeStore(batch.sparkSession, table_root)
    change = store.change()
    buckets = store.note(BUCKETS) or buckets
    change.note(BUCKETS, buckets)
    if change.has(APPLIED):
        # The bounds let the scan of applied positions skip most row groups.
        low, high = batch.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        applied = change.read(APPLIED).where(F.col("msg_offset").between(low, high))
        batch = batch.join(applied, POSITION_COLUMNS, "left_anti")
    delta = trip_latest_state(batch).select("*", _bucket(buckets)).checkpoint()
    touched = [row["bucket"] for row in delta.select("bucket").distinct().collect()]
    if change.has(TRIPS):
        known = change.read(TRIPS).where(F.col("bucket").isin(touched)).select(delta.columns)
        merged = latest_versions(known.union(delta)).select("*", _bucket(buckets))
        change.rewrite(TRIPS, change.partitions(TRIPS, "bucket", touched), merged.repartition("bucket"))
    else:
        change.replace(TRIPS, delta.repartition("bucket"), ["bucket"])
    change.append(APPLIED, batch.select(*POSITION_COLUMNS).sort(*POSITION_COLUMNS))
    change.commit()
    store.remove_superseded()


def read_trips(spark: SparkSession, table_root: str, schema) -> DataFrame:
    store = LakeStore(spark, table_root)
    if TRIPS not in store.tables():
        return spark.createDataFrame([], schema)
    return store.read(TRIPS).select(*TRIP_STATE_COLUMNS)
