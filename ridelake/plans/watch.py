"""One run of the freshness watcher over a listing table.

Computes the scan (stats, age, breach) of every watched prefix at ``as_of``,
appends it to the scan history, and appends one alert per prefix and UTC
minute of breach, skipping minutes already alerted in the alert history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import minute_of
from ridelake.operators.freshness import DEFAULT_SLA_SECONDS, SCAN_HISTORY_SCHEMA, freshness_watch
from ridelake.sources.tables import path_exists, read_table


def run_watch(
    listing: DataFrame,
    prefixes: list[str],
    as_of,
    history_path: str,
    alerts_path: str,
    sla_seconds: int = DEFAULT_SLA_SECONDS,
) -> DataFrame:
    """Scan, record the scan and send new alerts; return this run's scan rows."""
    spark = listing.sparkSession
    scans = freshness_watch(listing, prefixes, as_of, sla_seconds)
    now = F.col("scan_ts") == F.lit(as_of).cast("timestamp")
    if path_exists(spark, history_path):
        # A scan that is run again adds only prefixes not scanned at that time before.
        known = read_table(spark, history_path, SCAN_HISTORY_SCHEMA).where(now).select("prefix")
        scans = scans.join(known, "prefix", "left_anti").select(*scans.columns)
    scans.write.mode("append").parquet(history_path)
    this_run = read_table(spark, history_path, SCAN_HISTORY_SCHEMA).where(now & F.col("prefix").isin(prefixes))
    alerts = this_run.where("breach").select(
        "prefix",
        minute_of("scan_ts").alias("minute"),
        "scan_ts",
        F.col("freshness_seconds").alias("age_seconds_exact"),
    )
    if path_exists(spark, alerts_path):
        sent = spark.read.parquet(alerts_path).select("prefix", "minute")
        alerts = alerts.join(sent, ["prefix", "minute"], "left_anti")
    alerts.write.mode("append").parquet(alerts_path)
    return this_run
