"""Multi-step jobs: atomic publish, compaction, backfill, incremental merge, watcher run."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ridelake.functions.schemas import  BRONZE_SCHEMA, OBJECT_LISTING_SCHEMA
from ridelake.plans.backfill import backfill_from_replay
from ridelake.plans.watch import run_watch
from ridelake.sources.tables import current_location, lake_table, publish_table, read_published
from tests.conftest import bronze_df, trip, utc

BRONZE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_SCHEMA.fields)


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    root = str(tmp_path / "t")
    publish_table(spark.range(3), root)
    before = current_location(spark, root)
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error("boom")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish_table(failing, root)
    assert current_location(spark, root) == before
    assert read_published(spark, root, "id bigint").count() == 3


def test_backfill_round_trip(spark, sf0001, tmp_path):
    bronze = lake_table(spark, sf0001, "bronze_trips")
    wrong_date = bronze_df(spark, [trip("w", "CA-AB", ts=utc(2025, 9, 3, 1), event_date=dt.date(2025, 9, 1))])
    src = bronze.unionByName(wrong_date)
    got = backfill_from_replay(src, str(tmp_path / "work"))
    want = src.withColumn("event_date", F.to_date("ts")).withColumn("market", F.when(F.col("market") != "", F.col("market")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watch_run_records_history_and_alerts_once_per_minute(spark, tmp_path):
    old = utc(2025, 1, 1, 10)
    listing = spark.createDataFrame([("b/bronze/trips/x", 1, old), ("b/gold/y", 1, utc(2025, 1, 1, 11, 59))], OBJECT_LISTING_SCHEMA)
    hist, alerts = str(tmp_path / "hist"), str(tmp_path / "alerts")
    prefixes = ["b/bronze/trips", "b/gold", "b/none"]
    r1 = run_watch(listing, prefixes, utc(2025, 1, 1, 12, 0, 5), hist, alerts)
    assert {r["prefix"]: r["breach"] for r in r1.collect()} == {"b/bronze/trips": True, "b/gold": False, "b/none": False}
    run_watch(listing, prefixes, utc(2025, 1, 1, 12, 0, 35), hist, alerts)
    run_watch(listing, prefixes, utc(2025, 1, 1, 12, 1, 5), hist, alerts)
    assert spark.read.parquet(hist).count() == 9
    sent = sorted((r["prefix"], r["minute"].minute) for r in spark.read.parquet(alerts).collect())
    assert sent == [("b/bronze/trips", 0), ("b/bronze/trips", 1)]


def test_run_folders_live_under_the_session_checkpoint_folder(spark):
    from ridelake.session import new_run_folder, shared_root

    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first.startswith(f"{root}/ridelake/job/") and second.startswith(f"{root}/ridelake/job/")
    assert first != second
