"""How riders return, and hours in which a market's trips broke down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.columns import COMPLETED, status_is


def rider_retention(trips: DataFrame) -> DataFrame:
    """Riders of each weekly cohort who ride again: (market, cohort_week, week, riders, active, retention).

    A rider joins the cohort of the week, Monday to Sunday in UTC and named by its Monday, of their
    first completed trip in a market.  Every cohort gets all weeks from its own to the last week
    with such a trip in any market.  Null markets are a group of their own; rows without rider_id
    or ts are ignored.

    A rider's weeks are combined into one set before the shuffle, so neither repeated rows nor a
    busy rider add to it.
    """
    week = F.to_date(F.date_trunc("week", "ts")).alias("week")
    rides = trips.where(F.col("rider_id").isNotNull() & F.col("ts").isNotNull() & status_is("status", COMPLETED))
    rides = rides.select("market", "rider_id", week)
    active = (
        rides.groupBy("market", "rider_id")
        .agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
        .select("market", "cohort_week", F.explode("weeks").alias("week"))
        .groupBy("market", "cohort_week", "week")
        .count()
    )
    cohorts = active.groupBy("market", "cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("counts")
    )
    last = rides.agg(F.max("week")).scalar()
    riders, count = F.col("counts")[F.col("cohort_week")], F.coalesce(F.col("counts")[F.col("week")], F.lit(0))
    return cohorts.withColumn("week", F.explode(F.sequence("cohort_week", last, F.expr("INTERVAL 7 DAYS")))).select(
        "market",
        "cohort_week",
        "week",
        riders.alias("riders"),
        count.cast("bigint").alias("active"),
        (count / riders).alias("retention"),
    )


def volume_alerts(trips: DataFrame, as_of: dt.date, days: int = 7, share: float = 0.5) -> DataFrame:
    """Hours in which a market had fewer than ``share`` of its usual trips: (hour, market, trips, usual).

    Usual is the median of the same UTC hour on the ``days`` days before.  Hours without trips count
    as 0, also after a market's last trip, so a complete outage is seen.  Only hours before ``as_of``
    00:00 UTC are read and judged, and none in a market's first ``days`` days.  Rows without ts or
    market are ignored.

    Trips are counted per hour before anything is ordered, and each hour of the day is ordered alone.
    """
    end = int(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc).timestamp()) // 3600
    at = F.floor(F.unix_seconds("ts") / 3600).alias("at")
    counted = trips.where("market IS NOT NULL").select("market", at).where(F.col("at") < end).groupBy("market", "at").count()
    hours = (
        counted.groupBy("market")
        .agg(F.min("at").alias("first"))
        .withColumn("day", F.explode(F.sequence(F.floor(F.col("first") / 24), F.lit(end // 24 - 1).cast("bigint"))))
        .withColumn("at", F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)))
        .where("at >= first")
    )
    before = Window.partitionBy("market", F.pmod("at", F.lit(24))).orderBy("at").rowsBetween(-days, -1)
    return (
        hours.join(counted, ["market", "at"], "left")
        .withColumn("trips", F.coalesce("count", F.lit(0)).cast("bigint"))
        .withColumn("usual", F.percentile("trips", F.lit(0.5)).over(before))
        .where((F.col("at") >= F.col("first") + 24 * days) & (F.col("trips") < share * F.col("usual")))
        .select(F.timestamp_seconds(F.col("at") * 3600).alias("hour"), "market", "trips", "usual")
    )


# Reference SQL (DuckDB dialect).
RIDER_RETENTION_SQL = """
WITH rides AS (
  SELECT DISTINCT market, rider_id, date_trunc('week', ts)::DATE AS week FROM bronze_trips
  WHERE rider_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(status)) = 'completed'
), joined AS (
  SELECT *, min(week) OVER (PARTITION BY market, rider_id) AS cohort_week FROM rides
), cohorts AS (
  SELECT market, cohort_week, count(DISTINCT rider_id) AS riders FROM joined GROUP BY 1, 2
), weeks AS (
  SELECT *, unnest(generate_series(cohort_week, (SELECT max(week) FROM rides), INTERVAL 7 DAY))::DATE AS week FROM cohorts
)
SELECT w.market, w.cohort_week, w.week, w.riders, count(j.rider_id) AS active, count(j.rider_id) / w.riders AS retention
FROM weeks w LEFT JOIN joined j
  ON j.market IS NOT DISTINCT FROM w.market AND j.cohort_week = w.cohort_week AND j.week = w.week
GROUP BY 1, 2, 3, 4
"""

# With as_of 2025-09-29 and the other defaults.
VOLUME_ALERTS_SQL = """
WITH counted AS (
  SELECT market, date_trunc('hour', ts) AS hour, count(*) AS trips FROM bronze_trips
  WHERE market IS NOT NULL AND ts < TIMESTAMPTZ '2025-09-29 00:00:00+00' GROUP BY 1, 2
), hours AS (
  SELECT market, min(hour) AS first, unnest(generate_series(min(hour), TIMESTAMPTZ '2025-09-28 23:00:00+00', INTERVAL 1 HOUR)) AS hour
  FROM counted GROUP BY 1
), filled AS (
  SELECT h.*, coalesce(c.trips, 0) AS trips FROM hours h LEFT JOIN counted c USING (market, hour)
), judged AS (
  SELECT *, median(trips) OVER (PARTITION BY market, extract(hour FROM hour) ORDER BY hour
                                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual
  FROM filled
)
SELECT hour, market, trips, usual FROM judged WHERE hour >= first + INTERVAL 7 DAY AND trips < 0.5 * usual
"""
