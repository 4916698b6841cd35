"""Stores of tables that change together, and the jobs built on them, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ridelake.functions.schemas import  MESSAGE_SCHEMA
from ridelake.plans.quality_runs import record_past_runs, record_run, run_history
from tests.conftest import bronze_df, rows_set, trip, utc


def _files(root) -> dict[str, float]:
    found = {}
    for folder, _, names in os.walk(root):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith("parquet")}
    return found


def _bronze(spark):
    rows = []
    for i in range(60):
        market = ["CA-AB", "a/b c%", None, "", "007"][i % 5]
        rows.append(trip(f"t{i}", market, ts=utc(2025, 9, 20 + i % 4, i % 24), rider_id=[None, "r7", "R7", "r7 ", f"x{i}"][i * i % 7 % 5]))
    return bronze_df(spark, rows + rows[:4] + [(None,) * 14])


def _message(offset, at, part=0, **fields):
    payload = {"trip_id": f"t{part}-{offset}", "market": "CA-AB", "ts": at.isoformat(), "duration_sec": 600, **fields}
    return (None, json.dumps(payload).encode(), part, offset, at)


def _log(spark, rows):
    by_name = [dict(zip(["key", "value", "msg_partition", "msg_offset", "broker_ts"], row, strict=True)) for row in rows]
    return spark.createDataFrame([tuple(r[f] for f in MESSAGE_SCHEMA.names) for r in by_name], MESSAGE_SCHEMA)


WEEKS = [utc(2025, 9, 1), utc(2025, 9, 10), utc(2025, 9, 21, 23, 59)]


def _first_log():
    rows = [_message(i, at + dt.timedelta(seconds=j)) for j, at in enumerate(WEEKS) for i in range(10 * j, 10 * j + 10)]
    # The second week fails: too many trips are too long.
    rows[10:13] = [_message(10 + i, WEEKS[1], duration_sec=99_999) for i in range(3)]
    return [*rows, (None, b"no json", 1, 0, WEEKS[0]), _message(1, WEEKS[2], 1, ts=None), _message(2, WEEKS[2], 1)]


FIRST_CYCLES = [
    (dt.date(2025, 9, 1), 11, 11, 1, 0, True, 10, 1),
    (dt.date(2025, 9, 8), 10, 21, 1, 3, False, 10, 1),
    (dt.date(2025, 9, 15), 12, 33, 2, 3, False, 10, 1),
]


@pytest.fixture
def lasting(spark, tmp_path):
    """A store setting, and a small lake whose tables the test may replace."""
    spark.conf.set("spark.ridelake.store", str(tmp_path / "store"))
    yield str(tmp_path / "lake")
    spark.conf.unset("spark.ridelake.store")


def test_jobs_run_twice_on_one_store_report_one_run(spark, sf0001, lasting):
    from ridelake.plans import jobs

    for job in (jobs.validate_bronze_suite, jobs.freshness_watch, jobs.quality_run_history):
        assert rows_set(job(spark, sf0001)) == rows_set(job(spark, sf0001))


def test_marts_follow_bronze(spark, lasting):
    from ridelake.plans import jobs

    def load(n):
        bronze_df(spark, [trip(str(i), ts=utc(2025, 9, 27, i % 24)) for i in range(n)]).write.mode("overwrite").parquet(
            f"{lasting}/bronze_trips.parquet"
        )

    load(30)
    assert [r["silver_rows"] for r in jobs.mart_reconciliation(spark, lasting).collect()] == [30]
    first = jobs.latest_kpis(spark, lasting)
    assert first.inputFiles() == jobs.latest_kpis(spark, lasting).inputFiles()  # Gold is read, not built again.
    load(20)
    assert jobs.latest_kpis(spark, lasting).agg(F.sum("trips")).first()[0] == 20
    row = jobs.mart_reconciliation(spark, lasting).first()
    assert (row["silver_rows"], row["gold_trips"], row["matches"]) == (20, 20, True)
