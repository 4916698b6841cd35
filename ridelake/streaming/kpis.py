"""Streaming hourly per-market KPIs over arriving bronze rows.

A stateful streaming aggregation with no watermark: a late row still updates
its old hour.  The state is one aggregation buffer per (hour, market), bounded
by the history's span, not by trip volume.  Output is in ``update`` mode: each
micro-batch upserts the hours it changed into a table partitioned by day, so a
batch rewrites only the days it touched.  The checkpoint holds offsets and
state, so a restart resumes without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.marts import market_hourly_kpis
from ridelake.streaming.common import apply_trigger, upsert_by_day


def start_hourly_kpis(
    bronze: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    writer = (
        market_hourly_kpis(bronze)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_by_day(table_path, ["hour", "market"], "hour"))
    )
    return apply_trigger(writer, trigger).start()


def start_gold_merge(
    messages: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge each micro-batch of raw messages into the incremental hourly KPI table.

    The table must exist (``gold_merge.initialize``).  The micro-batch's epoch
    id is the batch id, so an epoch replayed after a restart is skipped.
    """
    from ridelake.plans import gold_merge

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: gold_merge.merge_messages(batch, f"epoch-{epoch_id}", table_root)
    )
    return apply_trigger(writer, trigger).start()
