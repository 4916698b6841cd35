"""Silver and gold marts, partition pruning, counts, preview and top-k."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions.schemas import BRONZE_COLUMNS, BRONZE_PARTITIONS, SILVER_COLUMNS
from ridelake.operators import marts
from ridelake.sources.tables import read_table
from ridelake.functions.schemas import BRONZE_SCHEMA
from tests.conftest import bronze_df, trip, utc


def mart_rows(spark):
    return bronze_df(
        spark,
        [
            trip("t1", "CA-AB", ts=utc(2025, 1, 2, 23, 59, 59), duration_sec=600, distance_km=5.0, fare=10.0),
            trip("t2", "CA-AB", ts=utc(2025, 1, 3, 0, 0, 0), duration_sec=600, distance_km=4.0, fare=10.0),
            trip("t2", "CA-AB", ts=utc(2025, 1, 3, 0, 0, 0), duration_sec=600, distance_km=4.0, fare=10.0),
            trip("t3", "CA-AB", "canceled", utc(2025, 1, 3, 0, 59, 59), 1200, 10.0, None),
            trip("t4", None, ts=utc(2025, 1, 3, 1, 0, 0), duration_sec=300, distance_km=1.0, fare=5.0),
            trip("t5", "CA-ON", ts=utc(2025, 1, 11, 8, 30), duration_sec=None, distance_km=2.0, fare=7.0),
            trip("t6", "CA-ON", ts=None, duration_sec=900, distance_km=3.0, fare=9.0),
        ],
    )


def test_silver_window_is_inclusive_and_open_ended(spark):
    silver = marts.silver_trips(mart_rows(spark), dt.date(2025, 1, 10), 7)
    assert silver.columns == SILVER_COLUMNS
    assert sorted(r["trip_id"] for r in silver.collect()) == ["t2", "t2", "t3", "t4", "t5"]


def test_gold_groups_nulls_and_skips_null_measures(spark):
    gold = marts.gold_market_hourly_kpis(mart_rows(spark), dt.date(2025, 1, 10))
    got = {(r["hour"], r["market"]): r for r in gold.collect()}
    assert len(got) == 3
    ab = got[(dt.datetime(2025, 1, 3, 0, 0), "CA-AB")]
    assert (ab["trips"], ab["avg_duration_sec"], ab["avg_distance_km"], ab["avg_fare"]) == (3, 800.0, 6.0, 10.0)
    null_market = got[(dt.datetime(2025, 1, 3, 1, 0), None)]
    assert null_market["trips"] == 1
    on = got[(dt.datetime(2025, 1, 11, 8, 0), "CA-ON")]
    assert on["avg_duration_sec"] is None and on["avg_fare"] == 7.0


def test_nan_fare_makes_mean_nan_and_markets_compare_exactly(spark):
    rows = [
        trip("a", "CA-AB", ts=utc(2025, 1, 3, 5), fare=float("nan")),
        trip("b", "CA-AB", ts=utc(2025, 1, 3, 5), fare=-4.0),
        trip("c", "ca-ab", ts=utc(2025, 1, 3, 5), fare=3.0),
    ]
    got = {r["market"]: r for r in marts.market_hourly_kpis(bronze_df(spark, rows)).collect()}
    assert got["CA-AB"]["avg_fare"] != got["CA-AB"]["avg_fare"]
    assert got["ca-ab"]["avg_fare"] == 3.0


def test_latest_kpis_orders_rows_and_breaks_ties_on_market(spark):
    rows = [trip(str(i), m, ts=utc(2025, 1, 3, h)) for i, (m, h) in enumerate(
        [("B", 5), ("A", 5), (None, 5), ("A", 4), ("C", 3)]
    )]
    gold = marts.market_hourly_kpis(bronze_df(spark, rows + [trip("n", "Z", ts=None)]))
    top = [(r["hour"].hour if r["hour"] else None, r["market"]) for r in marts.latest_kpis(gold, 4).collect()]
    assert top == [(5, "A"), (5, "B"), (5, None), (4, "A")]
    assert marts.latest_kpis(gold, 100).count() == 6


def test_partition_filter_prunes_partitioned_bronze(spark, tmp_path):
    rows = [
        trip("a", "CA-AB", ts=utc(2025, 9, 20, 1)),
        trip("b", "CA-AB", ts=utc(2025, 9, 22, 1)),
        trip("c", "CA-ON", ts=utc(2025, 9, 23, 1)),
        trip("d", None, ts=utc(2025, 9, 23, 1)),
        trip("e", "CA-AB", ts=None),
    ]
    path = str(tmp_path / "bronze")
    bronze_df(spark, rows).write.partitionBy(*BRONZE_PARTITIONS).parquet(path)
    bronze = read_table(spark, path, BRONZE_SCHEMA)
    assert bronze.columns == BRONZE_COLUMNS
    picked = marts.bronze_partition_filter(bronze, dt.date(2025, 9, 21), "CA-AB")
    assert [r["trip_id"] for r in picked.collect()] == ["b"]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "market" in plan.split("PartitionFilters")[1].split("]")[0]
    counts = marts.market_trip_counts(bronze, dt.date(2025, 9, 21), "CA-AB").collect()
    assert [(r["market"], r["trips"]) for r in counts] == [("CA-AB", 1)]
    assert marts.market_trip_counts(bronze, dt.date(2026, 1, 1), "CA-AB").count() == 0


def test_preview_returns_real_rows(spark, sf0001):
    from ridelake.sources.tables import lake_table

    bronze = lake_table(spark, sf0001, "bronze_trips")
    rows = marts.bronze_preview(bronze, 5).collect()
    assert len(rows) == 5
    # Every returned row is a bronze row, and none more often than it occurs.
    assert marts.bronze_preview(bronze, 5).exceptAll(bronze).count() == 0


def test_reconciliation_matches_when_built_from_same_bronze(spark, sf001):
    from ridelake.sources.tables import lake_table

    bronze = lake_table(spark, sf001, "bronze_trips").where(F.col("ts").isNotNull())
    silver = marts.silver_trips(bronze, dt.date(2025, 9, 28))
    rec = marts.mart_reconciliation(silver, marts.market_hourly_kpis(silver))
    bad = rec.where(~F.col("matches")).collect()
    mismatched_dates = bronze.where(F.col("event_date") != F.to_date("ts")).count()
    assert len(bad) == 0 or mismatched_dates > 0
    assert rec.agg(F.sum("silver_rows")).first()[0] == silver.count()


def test_gold_trips_sum_to_silver_rows_and_ignore_partitioning(spark, sf001):
    from ridelake.sources.tables import lake_table

    bronze = lake_table(spark, sf001, "bronze_trips")
    silver = marts.silver_trips(bronze, dt.date(2025, 9, 28))
    gold = marts.market_hourly_kpis(silver)
    assert gold.agg(F.sum("trips")).first()[0] == silver.count()

    def keyed(df):
        return {(r["hour"], r["market"]): r for r in marts.market_hourly_kpis(df).collect()}

    one, many = keyed(bronze.coalesce(1)), keyed(bronze.repartition(7, "trip_id"))
    assert set(one) == set(many)
    for k, a in one.items():
        b = many[k]
        assert a["trips"] == b["trips"]
        for c in ("avg_duration_sec", "avg_distance_km", "avg_fare"):
            x, y = a[c], b[c]
            assert (x is None and y is None) or (x != x and y != y) or abs(x - y) <= 1e-9 * max(1.0, abs(x))
