"""Trips expected per hour and market in the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.marts import market_hourly_kpis

WEEK_HOURS = 168


def _hourly(trips: DataFrame) -> DataFrame:
    """Trips per market and hour, hours counted from 1970: (market, at, trips)."""
    at = F.floor(F.unix_seconds("hour") / 3600)
    known = market_hourly_kpis(trips).where(F.col("hour").isNotNull() & F.col("market").isNotNull())
    return known.select("market", at.alias("at"), "trips")


def _start(as_of: dt.date) -> int:
    return int(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc).timestamp()) // 3600


def demand_forecast(trips: DataFrame, as_of: dt.date, weeks: int = 8, trust: float = 4.0) -> DataFrame:
    """Expected trips for each of the 168 hours from ``as_of`` 00:00 UTC on: (hour, market, expected_trips).

    The forecast of an hour is the mean count of the same hour of the week over the last ``weeks``
    weeks, hours without trips counting as 0.  Single hours of a small market say little, so the
    mean is drawn towards the market's share of what all markets have at that hour, which counts
    like ``trust`` further weeks.

    Only rows before ``as_of`` are read.  Every market with a trip there gets all hours; without
    any the result is empty.
    """
    start = _start(as_of)
    # The bound on the partition column keeps later partitions from being read.
    before = F.col("event_date").isNull() | (F.col("event_date") < F.lit(as_of))
    past = _hourly(trips.where(before & (F.col("ts") < F.timestamp_seconds(F.lit(start * 3600)))))
    recent = past.where(F.col("at") >= start - weeks * WEEK_HOURS)
    totals = past.agg(F.min("at").alias("first"), F.sum(F.when(F.col("at") >= start - weeks * WEEK_HOURS, F.col("trips"))).alias("trips"))
    first, all_trips = totals.first()
    slot = F.pmod(F.col("at") - start, F.lit(WEEK_HOURS)).alias("slot")
    by_slot = recent.groupBy("market", slot).agg(F.sum("trips").alias("trips"))
    by_market = by_slot.groupBy("market").agg(F.sum("trips").alias("market_trips"))
    overall = by_slot.groupBy("slot").agg(F.sum("trips").alias("slot_trips"))
    hours = past.select("market").distinct().withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    # Weeks of history that hold this hour; a history shorter than a week counts as one.
    seen = F.greatest(F.lit(1), F.least(F.lit(weeks), F.floor((F.col("slot") + (start - (first or start))) / WEEK_HOURS)))
    shared = F.coalesce(F.col("market_trips") * F.col("slot_trips") / F.lit(all_trips or 1), F.lit(0.0))
    expected = (F.coalesce("trips", F.lit(0)) + trust * shared / seen) / (seen + trust)
    return (
        hours.join(by_slot, ["market", "slot"], "left")
        .join(by_market, "market", "left")
        .join(F.broadcast(overall), "slot", "left")  # One row per hour of the week.
        .select(F.timestamp_seconds((F.col("slot") + start) * 3600).alias("hour"), "market", expected.alias("expected_trips"))
    )


def forecast_errors(forecast: DataFrame, trips: DataFrame) -> DataFrame:
    """How far a forecast was off, per market, beside the naive one.

    The naive forecast repeats the count of 168 hours earlier.  Columns: market, expected_trips,
    actual_trips, mean_squared_error, naive_error.  Hours without trips count as 0.
    """
    counts = _hourly(trips)
    at = F.floor(F.unix_seconds("hour") / 3600)
    actual = counts.select("market", "at", F.col("trips").alias("actual"))
    naive = counts.select("market", (F.col("at") + WEEK_HOURS).alias("at"), F.col("trips").alias("naive"))
    rows = forecast.withColumn("at", at).join(actual, ["market", "at"], "left").join(naive, ["market", "at"], "left")
    rows = rows.fillna(0, ["actual", "naive"])
    return rows.groupBy("market").agg(
        F.sum("expected_trips").alias("expected_trips"),
        F.sum("actual").alias("actual_trips"),
        F.avg((F.col("expected_trips") - F.col("actual")) ** 2).alias("mean_squared_error"),
        F.avg((F.col("naive") - F.col("actual")) ** 2).alias("naive_error"),
    )
