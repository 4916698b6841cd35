"""Declared schemas of the lakehouse tables.

The trip record is fixed at ingest: 13 event fields, all nullable, plus the
UTC calendar date of the event time.  Marts derive their columns from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a trip event, in declared order, with their types.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("rider_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("pickup_lat", T.DoubleType()),
        T.StructField("pickup_lon", T.DoubleType()),
        T.StructField("dropoff_lat", T.DoubleType()),
        T.StructField("dropoff_lon", T.DoubleType()),
        T.StructField("duration_sec", T.IntegerType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("fare", T.DoubleType()),
    ]
)
TRIP_FIELDS = [f.name for f in TRIP_SCHEMA.fields]

# Bronze: the trip event plus its UTC event date; stored partitioned by
# event_date, then market.
BRONZE_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
BRONZE_PARTITIONS = ["event_date", "market"]

# Silver: bronze without the four coordinates.
SILVER_COLUMNS = [
    "trip_id",
    "rider_id",
    "driver_id",
    "market",
    "status",
    "ts",
    "duration_sec",
    "distance_km",
    "fare",
    "event_date",
]

# Gold: one row per (hour, market).
GOLD_COLUMNS = ["hour", "market", "trips", "avg_duration_sec", "avg_distance_km", "avg_fare"]

# Raw message log as delivered by the broker.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

FEED_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

OBJECT_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("prefix", T.StringType()),
        T.StructField("scan_ts", T.TimestampType()),
        T.StructField("objects_total", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("last_modified_seconds", T.LongType()),
        T.StructField("freshness_seconds", T.DoubleType()),
    ]
)

QUALITY_RULES_SCHEMA = T.StructType(
    [
        T.StructField("suite_name", T.StringType()),
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("expectation_type", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("kwargs", T.StringType()),
    ]
)

# Declared schemas by table name, used when reading stored tables so that no
# type is inferred (a partition value 007 must stay the text 007).
TABLE_SCHEMAS = {
    "trip_messages": MESSAGE_SCHEMA,
    "bronze_trips": BRONZE_SCHEMA,
    "feed_archives": FEED_ARCHIVE_SCHEMA,
    "object_listing": OBJECT_LISTING_SCHEMA,
    "freshness_scans": SCAN_SCHEMA,
    "quality_rules": QUALITY_RULES_SCHEMA,
}
