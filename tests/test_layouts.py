"""Partitioned bronze, refreshes that fail half-way, strict payloads, and lasting stores."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelake.functions.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from ridelake.operators import quality
from ridelake.plans import jobs
from ridelake.session import STORE_SETTING
from ridelake.sources import feeds
from ridelake.sources.inventory import object_store_inventory
from ridelake.sources.tables import stored_table
from ridelake.streaming.freshness import start_stream_alerts
from tests.conftest import bronze_df, trip, utc


@pytest.fixture
def partitioned(spark, tmp_path):
    rows = [trip(f"t{i}", market=m, ts=utc(2025, 9, 27, i)) for i, m in enumerate(["007", "CA-AB", "CA-AB"])]
    path = str(tmp_path / "bronze")
    bronze_df(spark, rows).write.partitionBy("event_date", "market").parquet(path)
    return path


def test_partition_columns_return_to_their_place(spark, partitioned):
    bronze = stored_table(spark, partitioned, BRONZE_SCHEMA)
    assert bronze.columns == BRONZE_COLUMNS
    assert {r["market"] for r in bronze.collect()} == {"007", "CA-AB"}
    assert quality.validate(bronze, quality.BRONZE_SUITE[:1]).first()["success"]


def test_a_moved_data_column_still_fails(spark, partitioned, tmp_path):
    moved = spark.read.parquet(partitioned).select("fare", *[c for c in BRONZE_COLUMNS if c != "fare"])
    moved.write.partitionBy("event_date", "market").parquet(str(tmp_path / "moved"))
    stored = stored_table(spark, str(tmp_path / "moved"), BRONZE_SCHEMA)
    assert not quality.validate(stored, quality.BRONZE_SUITE[:1]).first()["success"]


def test_an_unclosed_quote_is_one_long_field():
    content = b'stop_id,stop_name\na,"' + b"x" * 200_000
    assert next(feeds.csv_blocks(content, ["stop_id"])) == [["a"]]


def test_dates_are_compared_as_dates(spark):
    bronze = bronze_df(spark, [trip("a", ts=utc(2025, 9, 1)), trip("b", ts=utc(2025, 9, 20))])
    for column in ("ts", "event_date"):
        rule = quality.Expectation(quality.BETWEEN, column, {"column": column, "min_value": "2025-09-10"})
        report = quality.validate(bronze, [rule]).first()
        assert not report["success"]


def test_object_listing_has_empty_and_hidden_files(spark, tmp_path):
    for name in ("a/x.txt", "a/_hidden", ".dot", "empty"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("" if name == "empty" else "x")
    got = {r["path"] for r in object_store_inventory(spark, f"file://{tmp_path}", prefixes=3).collect()}
    assert {"a/x.txt", "a/_hidden", ".dot", "empty"} <= got


def test_a_store_outlives_the_run(spark, sf0001, tmp_path):
    spark.conf.set(STORE_SETTING, str(tmp_path))
    try:
        first = jobs.bronze_stream_ingest(spark, sf0001).count()
        assert jobs.bronze_stream_ingest(spark, sf0001).count() == first
    finally:
        spark.conf.unset(STORE_SETTING)
