"""Work shifts of drivers, from the gaps between their trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.columns import COMPLETED, is_finite, status_is

#: Longer durations, like negative ones, are device errors and count as 0 seconds.
MAX_DURATION_SEC = 21600


def driver_shifts(trips: DataFrame, gap_sec: int = 14400) -> DataFrame:
    """Completed trips grouped into shifts: (driver_id, started, ended, trips, busy_sec, fares).

    A driver's shift ends when the next trip starts more than ``gap_sec`` after the latest end of
    all trips that started before it.  ``busy_sec`` counts overlapping trips once.  Rows without
    driver_id or ts are ignored, and rows equal in all columns count once.

    Trips are ordered within a driver's UTC day only.  What a day needs to know of earlier days,
    their latest end and their last shift, comes from one row per driver and day, so neither a
    long history nor a busy driver becomes one task.
    """
    duration = F.when(F.col("duration_sec").between(0, MAX_DURATION_SEC), F.col("duration_sec")).otherwise(0)
    start = F.unix_micros("ts")
    # Of trips with one start only the longest matters for gaps and busy time.
    starts = (
        trips.where(F.col("driver_id").isNotNull() & F.col("ts").isNotNull() & status_is("status", COMPLETED))
        .dropDuplicates()
        .groupBy("driver_id", F.to_date("ts").alias("day"), start.alias("start"))
        .agg(
            F.max(start + duration.cast("bigint") * 1_000_000).alias("end"),
            F.count("*").alias("trips"),
            F.sum(F.when(is_finite("fare"), F.col("fare"))).alias("fares"),
        )
    )
    earlier_days = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("driver_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("driver_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)

    ends = starts.groupBy("driver_id", "day").agg(F.max("end").alias("day_end"))
    ends = ends.select("driver_id", "day", F.max("day_end").over(earlier_days).alias("before"))
    # Latest end of all trips that started earlier; null for a driver's first.
    known = starts.join(ends, ["driver_id", "day"]).withColumn(
        "free", F.greatest("before", F.max("end").over(earlier))
    )
    first = F.col("free").isNull() | (F.col("start") > F.col("free") + gap_sec * 1_000_000)
    known = known.withColumn("first", F.when(first, F.col("start")))

    opened = known.groupBy("driver_id", "day").agg(F.max("first").alias("day_first"))
    opened = opened.select("driver_id", "day", F.max("day_first").over(earlier_days).alias("running"))
    busy = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "free"))
    return (
        known.join(opened, ["driver_id", "day"])
        .withColumn("started", F.coalesce(F.max("first").over(so_far), "running"))
        .groupBy("driver_id", "started")
        .agg(
            F.timestamp_micros(F.max("end")).alias("ended"),
            F.sum("trips").alias("trips"),
            (F.sum(busy) / 1_000_000).alias("busy_sec"),
            F.coalesce(F.sum("fares"), F.lit(0.0)).alias("fares"),
        )
        .withColumn("started", F.timestamp_micros("started"))
        .select("driver_id", "started", "ended", "trips", "busy_sec", "fares")
    )


# Reference SQL (DuckDB dialect) with the default gap.
DRIVER_SHIFTS_SQL = """
WITH trips AS (
  SELECT DISTINCT * FROM bronze_trips
  WHERE driver_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(status)) = 'completed'
), spans AS (
  SELECT driver_id, fare, epoch_us(ts) AS s,
         epoch_us(ts) + CASE WHEN duration_sec BETWEEN 0 AND 21600 THEN duration_sec ELSE 0 END::BIGINT * 1000000 AS e
  FROM trips
), starts AS (
  SELECT driver_id, s, max(e) AS e, count(*) AS n, sum(fare) FILTER (WHERE isfinite(fare)) AS f FROM spans GROUP BY 1, 2
), ordered AS (
  SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free
  FROM starts
), numbered AS (
  SELECT *, count(*) FILTER (WHERE free IS NULL OR s > free + 14400000000)
            OVER (PARTITION BY driver_id ORDER BY s) AS shift
  FROM ordered
)
SELECT driver_id, make_timestamp(min(s)) AS started, make_timestamp(max(e)) AS ended, sum(n)::BIGINT AS trips,
       sum(greatest(0, e - greatest(s, coalesce(free, s)))) / 1000000.0 AS busy_sec, coalesce(sum(f), 0) AS fares
FROM numbered GROUP BY driver_id, shift
"""
