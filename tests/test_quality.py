"""Expectations, suites, the declared-rules report and the gated refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from ridelake.operators import quality
from ridelake.sources.tables import lake_table
from tests.conftest import bronze_df, trip, utc


def report(df, suite):
    return {(r["expectation"], r["column_name"]): r for r in quality.validate(df, suite).collect()}


def durations(spark, values):
    return bronze_df(spark, [trip(str(i), ts=utc(2025, 1, 1), duration_sec=v) for i, v in enumerate(values)])


def between_success(spark, values):
    r = report(durations(spark, values), quality.BRONZE_SUITE[3:])
    return r[(quality.BETWEEN, "duration_sec")]


def test_between_bounds_and_mostly(spark):
    assert between_success(spark, [0, 21600])["unexpected_count"] == 0
    assert between_success(spark, [-1, 21601])["unexpected_count"] == 2
    assert between_success(spark, [10] * 98 + [-5] * 2)["success"] is True
    assert between_success(spark, [10] * 97 + [-5] * 3)["success"] is False
    r = between_success(spark, [10] * 48 + [-5] * 2 + [None] * 50)
    assert (r["success"], r["missing_count"], r["element_count"]) == (False, 50, 100)
    assert between_success(spark, [None, None])["success"] is True
    empty = durations(spark, [1]).where("false")
    assert report(empty, quality.BRONZE_SUITE[3:])[(quality.BETWEEN, "duration_sec")]["success"] is True


def test_not_null_and_column_order(spark):
    rows = [trip(str(i), ts=utc(2025, 1, 1)) for i in range(99)] + [trip(None, ts=utc(2025, 1, 1))]
    df = bronze_df(spark, rows)
    r = report(df, quality.BRONZE_SUITE)
    assert r[(quality.NOT_NULL, "trip_id")]["missing_count"] == 1
    assert r[(quality.NOT_NULL, "trip_id")]["success"] is False
    assert r[(quality.NOT_NULL, "ts")]["success"] is True
    assert r[(quality.COLUMNS_ORDERED, None)]["success"] is True
    moved = df.select(*[c for c in df.columns if c != "market"], "market")
    assert report(moved, quality.BRONZE_SUITE[:1])[(quality.COLUMNS_ORDERED, None)]["success"] is False
    assert report(df.drop("fare"), quality.BRONZE_SUITE[:1])[(quality.COLUMNS_ORDERED, None)]["success"] is False
    assert report(df.withColumn("x", F.lit(1)), quality.BRONZE_SUITE[:1])[(quality.COLUMNS_ORDERED, None)]["success"] is False


def test_suite_reads_the_table_once(spark, sf001):
    bronze = lake_table(spark, sf001, "bronze_trips")
    plan = quality.validate(bronze, quality.BRONZE_SUITE)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1


def test_declared_rules_with_unknown_kind_and_missing_column(spark, sf001):
    rules = spark.createDataFrame(
        [
            ("s1", 1, quality.NOT_NULL, "trip_id", '{"column": "trip_id"}'),
            ("s1", 2, quality.BETWEEN, "fare", '{"column": "fare", "min_value": 0}'),
            ("s2", 1, "expect_something_else", "fare", "{}"),
            ("s3", 1, quality.NOT_NULL, "no_such_column", '{"column": "no_such_column"}'),
        ],
        "suite_name string, rule_order int, expectation_type string, column_name string, kwargs string",
    )
    day = utc(2025, 1, 1)
    df = bronze_df(spark, [trip("a", ts=day, fare=float("nan")), trip("b", ts=day, fare=-1.0), trip("c", ts=day, fare=3.0)])
    got = {(r["suite_name"], r["rule_order"]): r for r in quality.validate_rules(df, quality.suite_from_rules(rules)).collect()}
    assert got[("s1", 1)]["success"] is True
    fare = got[("s1", 2)]
    assert (fare["unexpected_count"], fare["success"], fare["suite_success"]) == (2, False, False)
    for key in (("s2", 1), ("s3", 1)):
        assert got[key]["success"] is False and got[key]["element_count"] is None


def test_daily_quality_finds_failing_day(spark):
    rows = [trip(str(i), ts=utc(2025, 1, 1), duration_sec=60) for i in range(10)]
    rows += [trip(str(i), ts=utc(2025, 1, 2), duration_sec=99999) for i in range(10)]
    rows += [trip("n", ts=None)]
    out = quality.validate_by(bronze_df(spark, rows), quality.BRONZE_SUITE, ["event_date"])
    between = {r["event_date"]: r["success"] for r in out.where(F.col("expectation") == quality.BETWEEN).collect()}
    assert between == {dt.date(2025, 1, 1): True, dt.date(2025, 1, 2): False, None: True}
    assert out.count() == 12


def test_row_violations_list_each_broken_rule(spark):
    rows = [trip(None, ts=None, duration_sec=-1), trip("ok", ts=utc(2025, 1, 1)), trip("d", ts=utc(2025, 1, 1), duration_sec=None)]
    rules = sorted(r["rule"] for r in quality.rule_violations(bronze_df(spark, rows)).collect())
    assert rules == ["duration_out_of_range", "trip_id_null", "ts_null"]


def test_run_name_format(spark):
    df = bronze_df(spark, [trip("a", ts=utc(2025, 1, 1))])
    names = {r["run_name"] for r in quality.validate_run(df, quality.BRONZE_SUITE, utc(2025, 9, 29, 7, 5, 3)).collect()}
    assert names == {"20250929-070503-bronze"}


def test_declared_suites_against_pandas(spark, sf001):
    import json

    bronze = spark.read.parquet(f"{sf001}/bronze_trips.parquet")
    rules = lake_table(spark, sf001, "quality_rules")
    got = {(r["suite_name"], r["rule_order"]): r for r in quality.validate_rules(bronze, quality.suite_from_rules(rules)).collect()}
    pdf = bronze.toPandas()
    n = len(pdf)
    verdicts = {}
    for r in rules.collect():
        kw = json.loads(r["kwargs"])
        g = got[(r["suite_name"], r["rule_order"])]
        col = kw.get("column", r["column_name"])
        if r["expectation_type"] == quality.COLUMNS_ORDERED:
            ok = list(pdf.columns) == kw["column_list"]
            assert (g["element_count"], g["missing_count"], g["success"]) == (n, None, ok)
        elif r["expectation_type"] == quality.NOT_NULL:
            nulls = int(pdf[col].isna().sum())
            ok = nulls == 0
            assert (g["element_count"], g["missing_count"], g["unexpected_count"], g["success"]) == (n, nulls, nulls, ok)
        else:
            # Collected values keep null (None) and NaN apart; NaN is present and out of range.
            present = [v for (v,) in bronze.select(col).collect() if v is not None]
            lo, hi = kw.get("min_value", float("-inf")), kw.get("max_value", float("inf"))
            out = sum(1 for v in present if v != v or v < lo or v > hi)
            ok = len(present) == 0 or (len(present) - out) / len(present) >= kw.get("mostly", 1.0)
            assert (g["missing_count"], g["unexpected_count"], g["success"]) == (n - len(present), out, ok)
        verdicts.setdefault(r["suite_name"], []).append(ok)
    for (suite, _), g in got.items():
        assert g["suite_success"] == all(verdicts[suite])


def test_single_expectation_helpers(spark):
    df = durations(spark, [0, 5, -1, None])
    r = quality.expect_between(df, "duration_sec", 0, 21600, 0.5).collect()[0]
    assert (r["missing_count"], r["unexpected_count"], r["success"]) == (1, 1, True)
    assert quality.expect_not_null(df, "duration_sec").collect()[0]["success"] is False
    assert quality.expect_columns_ordered(df, df.columns).collect()[0]["success"] is True


def test_range_rule_on_text_reads_numbers(spark):
    rows = [trip("a", ts=utc(2025, 1, 1), rider_id="5"), trip("b", ts=utc(2025, 1, 1), rider_id="x"),
            trip("c", ts=utc(2025, 1, 1), rider_id=None), trip("d", ts=utc(2025, 1, 1), rider_id="50")]
    rule = quality.Expectation(quality.BETWEEN, "rider_id", {"column": "rider_id", "min_value": 0, "max_value": 10})
    r = quality.validate(bronze_df(spark, rows), [rule]).collect()[0]
    assert (r["missing_count"], r["unexpected_count"], r["success"]) == (1, 2, False)
