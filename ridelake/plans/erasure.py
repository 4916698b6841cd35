"""Erasure of riders from bronze and the marts, for privacy requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.schemas import BRONZE_PARTITIONS
from ridelake.operators import marts
from ridelake.plans.refresh import GOLD, SILVER, replace_marts
from ridelake.sources.store import LakeStore, file_folder

REPORT_SCHEMA = "event_date date, market string, rows_before bigint, rows_erased bigint, rows_after bigint"


def publish_lake(store: LakeStore, bronze: DataFrame, as_of: dt.date | str, days: int = 7) -> None:
    """Store bronze by date and market, with both marts built from it, in one commit."""
    change = store.change()
    change.replace("bronze_trips", bronze.hint("rebalance", *BRONZE_PARTITIONS), BRONZE_PARTITIONS)
    replace_marts(change, change.read("bronze_trips"), as_of, days)
    change.commit()


def erase_riders(store: LakeStore, riders: DataFrame) -> DataFrame:
    """Remove all trips of the riders in ``riders.rider_id`` from bronze and both marts.

    Ids compare exactly; rows without rider_id stay.  Only the files of bronze partitions that
    hold a listed rider are written anew.  Silver loses the same riders, and gold is computed
    from what is left of it.  All three change in one commit.  After it, the files that held
    erased rows are deleted where this run wrote them; ``store.remove_superseded()`` names those
    of earlier runs, which the keeper of the storage has to delete.

    Returns one row per bronze partition that held a listed rider, none if there was no such
    partition.  ``riders`` may be of any size, and repeated or null ids make no difference.
    """
    change = store.change()
    ids = riders.select(F.col("rider_id").alias("erased")).where("erased IS NOT NULL").distinct().checkpoint()
    bronze = change.read("bronze_trips")
    held = (
        bronze.select(*BRONZE_PARTITIONS, "rider_id", file_folder().alias("folder"))
        .join(ids, F.col("rider_id") == F.col("erased"), "left")
        .groupBy(*BRONZE_PARTITIONS, "folder")
        .agg(F.count("*").alias("rows"), F.count("erased").alias("hits"))
        .collect()
    )
    # Rows of each partition before, those erased, and those after.
    report: dict[tuple, list[int]] = {}
    for row in held:
        counts = report.setdefault((row["event_date"], row["market"]), [0, 0, 0])
        counts[0] += row["rows"]
        counts[1] += row["hits"]
        counts[2] += 0 if row["hits"] else row["rows"]
    touched = [store.relative("bronze_trips", row["folder"]) for row in held if row["hits"]]
    if touched:
        kept = change.read("bronze_trips", touched).join(ids, F.col("rider_id") == F.col("erased"), "left_anti")
        new = change.rewrite("bronze_trips", touched, kept.hint("rebalance", *BRONZE_PARTITIONS))
        for row in change.read("bronze_trips", new).groupBy(*BRONZE_PARTITIONS).count().collect():
            report[row["event_date"], row["market"]][2] += row["count"]
    silver = change.read(SILVER)
    kept = silver.join(ids, F.col("rider_id") == F.col("erased"), "left_anti")
    if touched or not silver.join(ids, F.col("rider_id") == F.col("erased"), "left_semi").isEmpty():
        change.replace(SILVER, kept)
        change.replace(GOLD, marts.market_hourly_kpis(change.read(SILVER)))
        change.commit()
    store.remove_superseded()
    return store.spark.createDataFrame([(*key, *counts) for key, counts in report.items() if counts[1]], REPORT_SCHEMA)
