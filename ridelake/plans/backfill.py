"""Backfill: rebuild bronze by replaying existing trips through ingestion.

Trips are encoded in the producer's message format, written as a replay log,
and ingested by the same streaming job that consumes the live topic, into a new
and empty bronze table.  The source table is only read.  Because encoding and
parsing are exact inverses, the new table holds the same rows, with
``event_date`` recomputed from ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA
from ridelake.operators.messages import encode_events
from ridelake.sources.tables import read_table
from ridelake.streaming.common import file_stream, run_to_end
from ridelake.streaming.ingest import start_bronze_ingest


def write_replay_log(trips: DataFrame, log_path: str) -> None:
    """Encode trips as keyed messages and write them as a message log."""
    encode_events(trips).select(
        "key",
        "value",
        F.spark_partition_id().alias("msg_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.lit(None).cast("timestamp").alias("broker_ts"),
    ).write.mode("errorifexists").parquet(log_path)


def backfill_from_replay(trips: DataFrame, work_folder: str) -> DataFrame:
    """Replay ``trips`` into a new bronze table under ``work_folder``; return its rows."""
    spark = trips.sparkSession
    log_path = f"{work_folder}/replay_log"
    bronze_path = f"{work_folder}/bronze_trips"
    write_replay_log(trips, log_path)
    stream = file_stream(spark, log_path, MESSAGE_SCHEMA)
    run_to_end(start_bronze_ingest(stream, bronze_path, f"{work_folder}/_checkpoints/ingest"))
    return read_table(spark, bronze_path, BRONZE_SCHEMA)
