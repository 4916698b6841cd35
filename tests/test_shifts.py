"""Driver shifts against a walk through each driver's trips, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import duckdb
import pytest

from ridelake.operators.shifts import DRIVER_SHIFTS_SQL, driver_shifts
from tests.conftest import bronze_df, trip, utc


def brute_shifts(rows, gap=14400):
    drivers = {}
    for r in {repr(r): r for r in rows}.values():
        if r[2] is not None and r[5] is not None and (r[4] or "").strip(" ").lower() == "completed":
            drivers.setdefault(r[2], []).append(r)
    out = []
    for driver, trips in drivers.items():
        shifts, free, previous = [], None, None
        for start in sorted({r[5] for r in trips}):
            same = [r for r in trips if r[5] == start]
            ends = [start + dt.timedelta(seconds=r[10] if r[10] is not None and 0 <= r[10] <= 21600 else 0) for r in same]
            if free is None or start > free + dt.timedelta(seconds=gap):
                shifts.append([start, start, 0, 0.0, 0.0])
            shift = shifts[-1]
            busy_from = max(start, free) if free else start
            free = max([*ends, free] if free else ends)
            shift[1] = max(shift[1], *ends)
            shift[2] += len(same)
            shift[3] += max(0.0, (free - busy_from).total_seconds())
            shift[4] += sum(r[12] for r in same if r[12] is not None and math.isfinite(r[12]))
        out += [(driver, *shift) for shift in shifts]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random.seed(4)
    out = []
    for i in range(500):
        ts = utc(2025, 9, 1) + dt.timedelta(minutes=random.choice([0, 30, 500]) + random.randrange(0, 9000, 30))
        out.append(
            trip(
                f"t{i}",
                status=random.choice([" Completed", "completed", "COMPLETED ", "canceled", None]),
                ts=None if i % 60 == 0 else ts,
                duration_sec=random.choice([None, -1, 0, 600, 7200, 21600, 21601]),
                fare=random.choice([None, math.nan, math.inf, -5.0, 10.25]),
                driver_id=random.choice(["d1", "d1", "D1", "d2 ", None]),
            )
        )
    nested = [(0, 21600), (600, 60), (600, 1200), (21600 + 14400, 60), (21600 + 28861, 0), (200_000, 5)]
    out += [trip(f"n{i}", ts=utc(2025, 9, 9, 22) + dt.timedelta(seconds=s), duration_sec=d, driver_id="nest") for i, (s, d) in enumerate(nested)]
    return out + out[:50] + out[-3:]


def test_shifts_match_a_walk_through_the_trips(spark, rows):
    got = [(r[0], r[1].astimezone(dt.timezone.utc), r[2].astimezone(dt.timezone.utc), *r[3:]) for r in driver_shifts(bronze_df(spark, rows)).collect()]
    expected = brute_shifts(rows)
    assert [r[:4] for r in sorted(got)] == [r[:4] for r in expected]
    for r, e in zip(sorted(got), expected, strict=True):
        assert r[4:] == pytest.approx(e[4:])
    assert len([r for r in got if r[0] == "nest"]) == 3


def test_shifts_match_reference_sql(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_trips.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW bronze_trips AS SELECT * FROM '{sf001}/bronze_trips.parquet'")
    expected = con.execute(f"SELECT driver_id, epoch_us(started), trips, round(busy_sec, 3), round(fares, 3) FROM ({DRIVER_SHIFTS_SQL})").fetchall()
    got = driver_shifts(bronze).selectExpr("driver_id", "unix_micros(started)", "trips", "round(busy_sec, 3)", "round(fares, 3)")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_no_window_runs_over_all_trips_of_a_driver(spark, rows):
    plan = driver_shifts(bronze_df(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    raw = [line for line in plan.splitlines() if "Window" in line and "day_" not in line]
    assert raw and all(", day#" in line.split("windowspecdefinition(")[1].split("ASC")[0] for line in raw)
