"""Incremental feed landing: land new archives as they arrive, each once.

The archive table is read as a file stream, so each new file of downloads is
processed once and progress lives in the checkpoint.  Each micro-batch
extracts its archives, merges the members into the landed files of the keys
it touches (the latest ``fetched_at`` wins, even when an older archive
arrives later), and overwrites only those key partitions.  The merge is
idempotent and the archive log counts each archive once, so a batch replayed
after a failure lands the same files; archives already in the log are
skipped.  Rejected archives are recorded in the log with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.sources.feeds import land_archives
from ridelake.streaming.common import apply_trigger


def start_incremental_landing(
    archives: DataFrame, landing_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land each micro-batch of new archives (see ``sources.feeds.land_archives``)."""
    writer = archives.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: land_archives(batch, landing_path)
    )
    return apply_trigger(writer, trigger).start()
