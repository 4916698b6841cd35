"""Checks and summaries over the typed transit-feed tables.

A feed is one landed (region, ingest_date).  Ids compare exactly as text
(``007`` is not ``7``; case and blanks matter).  Every operator is a set of
joins and aggregations keyed by feed and id, so it shuffles by key and scales
with the number of feeds and rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import clock_seconds
from ridelake.sources.feeds import FEED_FILES

FEED = ["region", "ingest_date"]

# The eight checks reported for every feed, in report order.
FEED_CHECKS = [
    "missing_files",
    "routes_key",
    "trips_key",
    "stops_key",
    "stop_times_key",
    "trips_route",
    "stop_times_trip",
    "stop_times_stop",
]


def _feed_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on feed and ``keys``; region compares null-safely."""
    cond = left["region"].eqNullSafe(right["region"]) & (left["ingest_date"] == right["ingest_date"])
    for k in keys:
        cond = cond & (left[k] == right[k])
    return left.join(right, cond, how)


def _key_violations(table: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows whose key is null or shared with another row of the same feed."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = table.groupBy(*FEED, *keys).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(null_key | (F.col("n") > 1), F.col("n")).otherwise(0)
    return counted.groupBy(*FEED).agg(F.sum(bad).cast("bigint").alias(name))


def _orphans(child: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Child rows whose non-null ``key`` is not a ``key`` of the same feed's parent."""
    ids = parent.where(F.col(key).isNotNull()).select(*FEED, key).distinct()
    c = child.where(F.col(key).isNotNull()).select(*FEED, key)
    missing = _feed_join(c, ids, [key], "left_anti")
    return missing.groupBy(*FEED).agg(F.count(F.lit(1)).alias(name))


def feed_validate(
    landed: DataFrame, routes: DataFrame, trips: DataFrame, stops: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Eight violation counts per landed feed, zeros included."""
    schedule_file = F.when(F.col("file_name").isin(*FEED_FILES), F.col("file_name"))
    present = F.count_distinct(schedule_file)
    feeds = landed.groupBy(*FEED).agg((F.lit(len(FEED_FILES)) - present).cast("bigint").alias("missing_files"))
    parts = [
        _key_violations(routes, ["route_id"], "routes_key"),
        _key_violations(trips, ["trip_id"], "trips_key"),
        _key_violations(stops, ["stop_id"], "stops_key"),
        _key_violations(stop_times, ["trip_id", "stop_sequence"], "stop_times_key"),
        _orphans(trips, routes, "route_id", "trips_route"),
        _orphans(stop_times, trips, "trip_id", "stop_times_trip"),
        _orphans(stop_times, stops, "stop_id", "stop_times_stop"),
    ]
    wide = feeds
    for p in parts:
        p = p.withColumnRenamed("region", "__r").withColumnRenamed("ingest_date", "__d")
        same_feed = wide["region"].eqNullSafe(F.col("__r")) & (wide["ingest_date"] == F.col("__d"))
        wide = wide.join(p, same_feed, "left").drop("__r", "__d")
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations"))
            for c in FEED_CHECKS
        ]
    )
    return wide.select(*FEED, F.inline(checks))


def feed_trip_spans(stop_times: DataFrame) -> DataFrame:
    """Per scheduled trip: stop events, sequence range and first-to-last time span."""
    spans = (
        stop_times.where(F.col("trip_id").isNotNull())
        .groupBy(*FEED, "trip_id")
        .agg(
            F.count(F.lit(1)).alias("stop_events"),
            F.min("stop_sequence").alias("first_sequence"),
            F.max("stop_sequence").alias("last_sequence"),
            F.min(clock_seconds("departure_time")).alias("start_sec"),
            F.max(clock_seconds("arrival_time")).alias("end_sec"),
        )
    )
    return spans.withColumn("span_sec", F.col("end_sec") - F.col("start_sec"))


def feed_route_summary(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per feed and route: trips, stop events, stops served, first departure, last arrival."""
    route_trips = trips.where(F.col("route_id").isNotNull()).select(*FEED, "route_id", "trip_id").distinct()
    base = route_trips.groupBy(*FEED, "route_id").agg(F.count_distinct("trip_id").alias("trips"))
    st = stop_times.where(F.col("trip_id").isNotNull()).select(
        *FEED,
        "trip_id",
        "stop_id",
        clock_seconds("departure_time").alias("dep"),
        clock_seconds("arrival_time").alias("arr"),
    )
    rt = route_trips.where(F.col("trip_id").isNotNull())
    events = _feed_join(st, rt, ["trip_id"], "inner").select(
        st["region"], st["ingest_date"], rt["route_id"], st["stop_id"], st["dep"], st["arr"]
    )
    agg = events.groupBy(*FEED, "route_id").agg(
        F.count(F.lit(1)).alias("stop_events"),
        F.count_distinct("stop_id").alias("stops"),
        F.min("dep").alias("first_departure_sec"),
        F.max("arr").alias("last_arrival_sec"),
    )
    out = _feed_join(base, agg, ["route_id"], "left").select(
        base["region"],
        base["ingest_date"],
        base["route_id"],
        base["trips"],
        F.coalesce(agg["stop_events"], F.lit(0)).alias("stop_events"),
        F.coalesce(agg["stops"], F.lit(0)).alias("stops"),
        agg["first_departure_sec"],
        agg["last_arrival_sec"],
    )
    return out


def feed_stop_activity(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per feed and stop: stop events, distinct trips, distinct routes serving it."""
    st = stop_times.where(F.col("stop_id").isNotNull())
    base = st.groupBy(*FEED, "stop_id").agg(
        F.count(F.lit(1)).alias("stop_events"),
        F.count_distinct("trip_id").alias("trips"),
    )
    stop_trips = st.where(F.col("trip_id").isNotNull()).select(*FEED, "stop_id", "trip_id").distinct()
    trip_routes = trips.where(F.col("route_id").isNotNull() & F.col("trip_id").isNotNull()).select(
        *FEED, "trip_id", "route_id"
    ).distinct()
    served = _feed_join(stop_trips, trip_routes, ["trip_id"], "inner").select(
        stop_trips["region"], stop_trips["ingest_date"], stop_trips["stop_id"], trip_routes["route_id"]
    )
    routes = served.groupBy(*FEED, "stop_id").agg(F.count_distinct("route_id").alias("routes"))
    return _feed_join(base, routes, ["stop_id"], "left").select(
        base["region"],
        base["ingest_date"],
        base["stop_id"],
        base["stop_events"],
        base["trips"],
        F.coalesce(routes["routes"], F.lit(0)).alias("routes"),
    )
