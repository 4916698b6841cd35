"""Shared fixtures: one local Spark session for the whole run, and the test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ridelake.functions.schemas import BRONZE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ridelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def trip(
    trip_id="t1",
    market="CA-AB",
    status="completed",
    ts=None,
    duration_sec=600,
    distance_km=5.0,
    fare=10.0,
    rider_id="r1",
    driver_id="d1",
    pickup=(51.05, -113.95),
    dropoff=(51.06, -113.94),
    event_date="auto",
):
    """One bronze row; event_date defaults to the UTC date of ts."""
    if event_date == "auto":
        event_date = ts.astimezone(dt.timezone.utc).date() if ts is not None else None
    return (
        trip_id,
        rider_id,
        driver_id,
        market,
        status,
        ts,
        pickup[0],
        pickup[1],
        dropoff[0],
        dropoff[1],
        duration_sec,
        distance_km,
        fare,
        event_date,
    )


def bronze_df(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def rows_set(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
