"""Streaming freshness: SLA alerts and per-prefix object gauges.

Alerts: breaching scans are reduced to one per (prefix, UTC minute) by a
streaming deduplication on that key with a watermark on the minute.  The
dedup state is checkpointed, so a restart never repeats an alert, and it is
evicted once the watermark (largest minute seen minus ``delay``) passes, so
state stays bounded.  A breach more than ``delay`` behind the newest scan may
be dropped; in-order input loses nothing.  ``delay`` should be whole minutes.

Gauges: distinct objects per prefix come from a streaming deduplication of
(prefix, path) followed by a count, and the newest modification from a
separate max aggregation, which needs no dedup.  Both publish their complete
result on every batch, and the gauges are read by joining them to the watch
list, so a prefix without objects reports 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.columns import minute_of
from ridelake.operators.freshness import (
    DEFAULT_SLA_SECONDS,
    breach_flag,
    epoch_seconds_floor,
    objects_under,
    prefixes_frame,
)
from ridelake.sources.tables import read_published
from ridelake.streaming.common import apply_trigger, publish_each_batch


def alert_pairs(scans: DataFrame, sla_seconds: int = DEFAULT_SLA_SECONDS, delay: str = "10 minutes") -> DataFrame:
    breaching = scans.where(breach_flag(F.col("last_modified"), F.col("freshness_seconds"), sla_seconds))
    return (
        breaching.select("prefix", minute_of("scan_ts").alias("minute"))
        # A minute starts up to one minute before its scans, and Spark drops rows at the watermark itself.
        .withWatermark("minute", f"{delay} 1 minute")
        .dropDuplicates(["prefix", "minute"])
    )


def start_stream_alerts(
    scans: DataFrame,
    alerts_path: str,
    checkpoint: str,
    sla_seconds: int = DEFAULT_SLA_SECONDS,
    delay: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append one alert per (prefix, minute) to ``alerts_path`` (exactly once)."""
    writer = (
        alert_pairs(scans, sla_seconds, delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return apply_trigger(writer, trigger).start(alerts_path)


def start_prefix_gauges(
    listing: DataFrame,
    prefixes: list[str],
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the two gauge queries (distinct objects, newest modification)."""
    under = objects_under(listing, prefixes)
    counts = (
        under.dropDuplicates(["prefix", "path"])
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("objects_total"))
    )
    newest = under.groupBy("prefix").agg(F.max("last_modified").alias("last_modified"))
    queries = []
    for name, frame in (("objects", counts), ("newest", newest)):
        writer = (
            frame.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(publish_each_batch(f"{table_root}/{name}"))
        )
        queries.append(apply_trigger(writer, trigger).start())
    return queries


def read_prefix_gauges(spark: SparkSession, prefixes: list[str], table_root: str) -> DataFrame:
    """Current gauges for every watched prefix."""
    counts = read_published(spark, f"{table_root}/objects", "prefix string, objects_total bigint")
    newest = read_published(spark, f"{table_root}/newest", "prefix string, last_modified timestamp")
    return (
        prefixes_frame(spark, prefixes)
        .join(counts, "prefix", "left")
        .join(newest, "prefix", "left")
        .select(
            "prefix",
            F.coalesce("objects_total", F.lit(0)).cast("bigint").alias("objects_total"),
            "last_modified",
            F.coalesce(epoch_seconds_floor("last_modified"), F.lit(0)).cast("bigint").alias("last_modified_seconds"),
        )
    )
