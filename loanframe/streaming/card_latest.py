"""Streaming upsert of card balance deliveries: each loan-month keeps its latest delivery.

Every micro-batch is merged into the keyed table with "largest loaded_at wins", which
is order-independent and idempotent, so restatements arriving months later replace the
earlier balance while a stale re-send never does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanframe.sources.sinks import read_keyed, upsert_latest

KEY = ("sk_id_prev", "months_balance")
ORDER = ("loaded_at",)
COLUMNS = ("sk_id_prev", "months_balance", "sk_id_curr", "amt_balance", "amt_total_receivable", "loaded_at")


def start_card_latest(
    spark: SparkSession, deliveries: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, batch.select(*COLUMNS), target, KEY, ORDER)

    writer = deliveries.select(*COLUMNS).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_card_latest(spark: SparkSession, target: str) -> DataFrame:
    return read_keyed(spark, target).select(*COLUMNS)
