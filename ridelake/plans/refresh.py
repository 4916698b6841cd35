"""Gated mart refresh: validate bronze, then publish silver and gold together.

The suite runs first, in one scan.  Only when every expectation succeeds are silver and gold
replaced, in one commit of their store: readers see both old marts or both new ones, and a job
that stops in between leaves both as they were.

Silver and gold come from the same bronze DataFrame that was validated, whose file listing is
fixed when it is created, so the rows checked are the rows published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ridelake.operators import marts, quality
from ridelake.sources.store import Change, LakeStore

SILVER, GOLD, RUNS = "silver_trips", "gold_market_hourly_kpis", "refresh_runs"


def replace_marts(change: Change, bronze: DataFrame, as_of: dt.date | str, days: int = 7) -> None:
    """Stage silver, and gold from that very silver."""
    change.replace(SILVER, marts.silver_trips(bronze, as_of, days))
    change.replace(GOLD, marts.market_hourly_kpis(change.read(SILVER)))


def refresh_marts(
    bronze: DataFrame,
    suite: list[quality.Expectation],
    as_of: dt.date | str,
    run_ts: dt.datetime | str,
    store: LakeStore,
    days: int = 7,
) -> DataFrame:
    """Validate ``bronze`` and, if it passes, replace both marts of ``store``.

    Returns the validation report (one row per expectation, with run_name), which is also
    appended to the store's table of runs.
    """
    judged = quality.validate_run(bronze, suite, run_ts)
    rows = judged.collect()
    report = bronze.sparkSession.createDataFrame(rows, judged.schema)
    change = store.change()
    change.append(RUNS, report.coalesce(1))
    if rows and all(bool(row["success"]) for row in rows):
        replace_marts(change, bronze, as_of, days)
    change.commit()
    return report
