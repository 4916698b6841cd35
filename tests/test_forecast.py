"""The demand forecast against the naive one, and what it may read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators.forecast import demand_forecast, forecast_errors
from tests.conftest import bronze_df, rows_set, trip, utc

AS_OF = dt.date(2025, 9, 22)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_the_naive_one(spark, data_root, scale):
    bronze = spark.read.parquet(f"{data_root}/{scale}/bronze_trips.parquet")
    forecast = demand_forecast(bronze, AS_OF)
    errors = forecast_errors(forecast, bronze).agg(
        F.avg("mean_squared_error"), F.avg("naive_error"), F.sum("expected_trips"), F.sum("actual_trips")
    )
    ours, naive, expected, actual = errors.first()
    assert ours <= naive and abs(expected - actual) <= 0.25 * actual


def test_later_rows_do_not_change_the_forecast(spark):
    start = utc(2025, 9, 22)
    past = [trip(str(i), ["A", "B", None][i % 3], ts=start - dt.timedelta(hours=1 + 5 * i)) for i in range(90)]
    later = [trip(f"l{i}", "C", ts=start + dt.timedelta(hours=i)) for i in range(50)]
    got = demand_forecast(bronze_df(spark, past + [trip("x", "A", ts=None)]), AS_OF)
    assert rows_set(got) == rows_set(demand_forecast(bronze_df(spark, past + later), AS_OF))
    assert got.count() == 2 * 168 and got.agg(F.min("expected_trips")).first()[0] >= 0
    assert got.agg(F.min("hour"), F.max("hour")).first()[0].astimezone(dt.timezone.utc) == start
    assert demand_forecast(bronze_df(spark, later), AS_OF).collect() == []
