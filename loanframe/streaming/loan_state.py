"""Per-loan state of point-of-sale deliveries, maintained by a streaming aggregation.

State per loan (kept by Spark's state store between micro-batches): the set of months
seen, the latest (month, loaded_at, status), the worst delay and the largest applicant
key. All of these are unchanged by repeated rows and by arrival order, so late rows are
simply folded in. Each micro-batch's changed loans replace their rows in the keyed
state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanframe.sources.sinks import read_keyed, upsert_latest
from loanframe.streaming.source import prefer_rocksdb_state

KEY = ("sk_id_prev",)
ORDER = ("_batch",)
STATE_COLUMNS = ("sk_id_prev", "sk_id_curr", "n_months", "latest_month", "latest_status", "max_dpd")


def loan_state_updates(deliveries: DataFrame) -> DataFrame:
    """Streaming aggregate: one up-to-date row per loan touched by a batch."""
    agg = deliveries.groupBy("sk_id_prev").agg(
        F.max("sk_id_curr").alias("sk_id_curr"),
        F.size(F.collect_set("months_balance")).cast("bigint").alias("n_months"),
        F.max(F.struct("months_balance", "loaded_at", "name_contract_status")).alias("_latest"),
        F.max("sk_dpd").cast("bigint").alias("max_dpd"),
    )
    return agg.select(
        "sk_id_prev",
        "sk_id_curr",
        "n_months",
        F.col("_latest.months_balance").cast("bigint").alias("latest_month"),
        F.col("_latest.name_contract_status").alias("latest_status"),
        "max_dpd",
    )


def start_loan_state(
    spark: SparkSession, deliveries: DataFrame, state_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run the aggregation and merge each batch's updated loans into ``state_table``."""
    prefer_rocksdb_state(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        upsert_latest(spark, rows, state_table, KEY, ORDER)

    writer = (
        loan_state_updates(deliveries)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_loan_state(spark: SparkSession, state_table: str) -> DataFrame:
    return read_keyed(spark, state_table).select(*STATE_COLUMNS)
