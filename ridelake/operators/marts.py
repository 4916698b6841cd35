"""Bronze reads and the silver and gold marts.

- silver: recent bronze rows without coordinates, no cleaning.
- gold: hourly per-market trip count and unrounded means.

Date bounds filter on ``event_date`` itself, the leading partition column of
bronze, so a partitioned bronze table is pruned to the matching folders and a
single-file one skips row groups by their statistics.  Aggregations are plain
``groupBy`` aggregates: Spark combines map-side, so a hot market costs one
partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import CANCELED, COMPLETED, hour_of, is_finite, status_is
from ridelake.functions.schemas import BRONZE_COLUMNS, GOLD_COLUMNS, SILVER_COLUMNS


def _date(value: dt.date | str) -> Column:
    return F.lit(value).cast("date")


def bronze_partition_filter(bronze: DataFrame, since: dt.date | str, market: str) -> DataFrame:
    """Bronze rows of one market from a date on, in declared column order.

    Both predicates are on partition columns; null dates or markets never match.
    """
    return bronze.where((F.col("event_date") >= _date(since)) & (F.col("market") == F.lit(market))).select(
        *BRONZE_COLUMNS
    )


def market_trip_counts(bronze: DataFrame, since: dt.date | str, market: str) -> DataFrame:
    """Row count for one market since a date; no row when nothing matches."""
    return (
        bronze_partition_filter(bronze, since, market)
        .groupBy("market")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def bronze_preview(bronze: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` bronze rows, all columns, in no defined order."""
    return bronze.select(*BRONZE_COLUMNS).limit(n)


def silver_trips(bronze: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """Bronze rows with ``event_date >= as_of - days``, without coordinates.

    The bound is inclusive with no upper end, so future dates are kept and
    null dates are dropped.  Nothing is deduplicated or cleaned.
    """
    return bronze.where(F.col("event_date") >= F.date_sub(_date(as_of), days)).select(*SILVER_COLUMNS)


def market_hourly_kpis(trips: DataFrame) -> DataFrame:
    """Trips and unrounded mean duration, distance and fare per UTC hour and market.

    Null hour and null market form their own groups; each mean skips its own
    nulls, and a NaN fare makes the mean NaN.
    """
    return (
        trips.groupBy(hour_of("ts").alias("hour"), F.col("market"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("duration_sec").alias("avg_duration_sec"),
            F.avg("distance_km").alias("avg_distance_km"),
            F.avg("fare").alias("avg_fare"),
        )
        .select(*GOLD_COLUMNS)
    )


def gold_market_hourly_kpis(bronze: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """The gold mart: hourly KPIs over the silver window."""
    return market_hourly_kpis(silver_trips(bronze, as_of, days))


def latest_kpis(gold: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest KPI rows: hour descending, then market, nulls last."""
    return gold.orderBy(F.col("hour").desc_nulls_last(), F.col("market").asc_nulls_last()).limit(n)


def bronze_partition_counts(bronze: DataFrame) -> DataFrame:
    """Rows, distinct trips and time span per storage partition (event_date, market)."""
    return bronze.groupBy("event_date", "market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_id").alias("trips"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def market_daily_kpis(bronze: DataFrame) -> DataFrame:
    """Per event date and market: trips, completed, canceled, gross fare, mean duration."""
    return (
        bronze.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "market")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(status_is("status", COMPLETED)).alias("completed"),
            F.count_if(status_is("status", CANCELED)).alias("canceled"),
            F.coalesce(F.sum(F.when(is_finite("fare"), F.col("fare"))), F.lit(0.0)).alias("gross_fare"),
            F.avg("duration_sec").alias("avg_duration_sec"),
        )
    )


def mart_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare silver row counts with gold trip sums per event date and market.

    Gold hours are mapped to their UTC date; markets join null-safely.
    """
    s = silver.groupBy("event_date", "market").agg(F.count(F.lit(1)).alias("silver_rows"))
    g = (
        gold.where(F.col("hour").isNotNull())
        .groupBy(F.to_date("hour").alias("g_date"), F.col("market").alias("g_market"))
        .agg(F.sum("trips").alias("gold_trips"))
    )
    joined = s.join(
        g,
        (s["event_date"] == g["g_date"]) & s["market"].eqNullSafe(g["g_market"]),
        "left",
    )
    gold_trips = F.coalesce(F.col("gold_trips"), F.lit(0)).cast("bigint")
    return joined.select(
        "event_date",
        "market",
        "silver_rows",
        gold_trips.alias("gold_trips"),
        (F.col("silver_rows") == gold_trips).alias("matches"),
    )


# Reference SQL (DuckDB dialect) for the mart queries with the default job
# parameters: as_of 2025-09-28, a 7-day window, market CA-AB since 2025-09-21.
SILVER_TRIPS_SQL = """
SELECT trip_id, rider_id, driver_id, market, status, ts, duration_sec, distance_km, fare, event_date
FROM bronze_trips
WHERE event_date >= DATE '2025-09-21'
"""

GOLD_MARKET_HOURLY_KPIS_SQL = """
SELECT date_trunc('hour', ts) AS hour, market, count(*) AS trips,
       avg(duration_sec) AS avg_duration_sec, avg(distance_km) AS avg_distance_km, avg(fare) AS avg_fare
FROM bronze_trips
WHERE event_date >= DATE '2025-09-21'
GROUP BY 1, 2
"""

HOURLY_KPIS_FULL_HISTORY_SQL = """
SELECT date_trunc('hour', ts) AS hour, market, count(*) AS trips,
       avg(duration_sec) AS avg_duration_sec, avg(distance_km) AS avg_distance_km, avg(fare) AS avg_fare
FROM bronze_trips
GROUP BY 1, 2
"""

LATEST_KPIS_SQL = """
SELECT * FROM (
  SELECT date_trunc('hour', ts) AS hour, market, count(*) AS trips,
         avg(duration_sec) AS avg_duration_sec, avg(distance_km) AS avg_distance_km, avg(fare) AS avg_fare
  FROM bronze_trips
  WHERE event_date >= DATE '2025-09-21'
  GROUP BY 1, 2
) ORDER BY hour DESC NULLS LAST, market ASC NULLS LAST
LIMIT 20
"""

BRONZE_PARTITION_FILTER_SQL = """
SELECT trip_id, rider_id, driver_id, market, status, ts, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon,
       duration_sec, distance_km, fare, event_date
FROM bronze_trips
WHERE event_date >= DATE '2025-09-21' AND market = 'CA-AB'
"""

MARKET_TRIP_COUNTS_SQL = """
SELECT market, count(*) AS trips
FROM bronze_trips
WHERE event_date >= DATE '2025-09-21' AND market = 'CA-AB'
GROUP BY market
"""

BRONZE_PARTITION_COUNTS_SQL = """
SELECT event_date, market, count(*) AS rows, count(DISTINCT trip_id) AS trips,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM bronze_trips
GROUP BY event_date, market
"""

MARKET_DAILY_KPIS_SQL = """
SELECT event_date, market, count(*) AS trips,
       count(*) FILTER (WHERE lower(trim(status)) = 'completed') AS completed,
       count(*) FILTER (WHERE lower(trim(status)) = 'canceled') AS canceled,
       coalesce(sum(fare) FILTER (WHERE fare IS NOT NULL AND isfinite(fare)), 0.0) AS gross_fare,
       avg(duration_sec) AS avg_duration_sec
FROM bronze_trips
WHERE event_date IS NOT NULL
GROUP BY event_date, market
"""

MART_RECONCILIATION_SQL = """
WITH silver AS (
  SELECT * FROM bronze_trips WHERE event_date >= DATE '2025-09-21'
), s AS (
  SELECT event_date, market, count(*) AS silver_rows FROM silver GROUP BY ALL
), g AS (
  SELECT CAST(date_trunc('hour', ts) AS DATE) AS d, market, count(*) AS trips
  FROM silver WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT s.event_date, s.market, s.silver_rows,
       CAST(coalesce(sum(g.trips), 0) AS BIGINT) AS gold_trips,
       s.silver_rows = CAST(coalesce(sum(g.trips), 0) AS BIGINT) AS matches
FROM s LEFT JOIN g ON s.event_date = g.d AND s.market IS NOT DISTINCT FROM g.market
GROUP BY s.event_date, s.market, s.silver_rows
"""
