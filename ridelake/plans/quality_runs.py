"""Records of validation runs, kept in a store, and their history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators import quality
from ridelake.sources.store import LakeStore

RUNS = "quality_runs"


def record_run(store: LakeStore, bronze: DataFrame, suite: list[quality.Expectation], run_ts: dt.datetime) -> DataFrame:
    """Judge bronze by a suite, keep the report, and return it.

    A record of the same run name is replaced, so a run can be repeated.
    """
    report = quality.validate_run(bronze, suite, run_ts)
    rows = report.withColumn("run_ts", F.lit(run_ts).cast("timestamp")).withColumn("position", F.monotonically_increasing_id())
    rows = store.spark.createDataFrame(rows.collect(), rows.schema)
    change = store.change()
    kept = rows
    if change.has(RUNS):
        others = change.read(RUNS).join(rows.select("run_name").distinct(), "run_name", "left_anti")
        kept = others.select(rows.columns).union(rows)
    change.replace(RUNS, kept.coalesce(1))
    change.commit()
    store.remove_superseded()
    return rows.select(report.columns)


def record_past_runs(
    store: LakeStore, bronze: DataFrame, suite: list[quality.Expectation], dates: list[dt.date]
) -> None:
    """Judge bronze as it stood at the end of each date, as if the suite had run at the next midnight (UTC)."""
    for date in dates:
        so_far = bronze.where(F.col("event_date").isNull() | (F.col("event_date") <= F.lit(date)))
        record_run(store, so_far, suite, dt.datetime.combine(date + dt.timedelta(days=1), dt.time(), dt.timezone.utc))


def run_history(store: LakeStore) -> DataFrame:
    """One row per recorded run and expectation, with the run's verdict and the change since the run before.

    The records are a few rows per run, so ordering an expectation's runs takes one small task.
    """
    runs = store.read(RUNS)
    before = F.lag("unexpected_count").over(Window.partitionBy("expectation", "column_name").orderBy("run_ts", "run_name"))
    verdict = F.min(F.coalesce("success", F.lit(False)).cast("int")).over(Window.partitionBy("run_name")) == 1
    return runs.select(
        "run_name",
        "run_ts",
        *quality.REPORT_COLUMNS,
        verdict.alias("run_success"),
        (F.col("unexpected_count") - before).alias("unexpected_change"),
    )
