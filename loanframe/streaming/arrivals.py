"""Streaming count of point-of-sale rows per arrival day, with rows that arrive late.

Deliveries are read in ``loaded_at`` order. Exact copies are
dropped by a 128-bit hash of the whole row, kept in the state store for as long as the
stream runs, so a row counts once however late it or its copy arrives. A small keyed table keeps the earliest ``loaded_at`` of every month; a row is
late when it arrives more than 15 days after that. Each micro-batch writes its own
counts under its batch id (overwritten on a retry), and the daily result sums them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanframe.sources.sinks import path_exists, read_keyed, upsert_latest
from loanframe.streaming.source import prefer_rocksdb_state

LATE_AFTER_DAYS = 15


def distinct_arrivals(deliveries: DataFrame) -> DataFrame:
    """Month and load time of every distinct row.

    The whole row is hashed, but only these columns go on to the shuffle that brings copies together.
    """
    # A hash skips nulls, so whether a value is null is hashed as well.
    row = [x for c in deliveries.columns for x in (F.col(c), F.col(c).isNull())]
    hashes = F.xxhash64(*row).alias("_h1"), F.xxhash64(F.lit("second"), *reversed(row)).alias("_h2")
    return deliveries.select("months_balance", "loaded_at", *hashes).dropDuplicates(["_h1", "_h2"]).drop("_h1", "_h2")


def start_daily_arrivals(
    spark: SparkSession,
    deliveries: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    prefer_rocksdb_state(spark)
    month_first = f"{out_dir}/month_first"
    counts = f"{out_dir}/batch_counts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        firsts = rows.groupBy("months_balance").agg(F.min("loaded_at").alias("first_loaded"))
        # keep the earliest load per month: the largest negated time wins
        upsert_latest(
            spark,
            firsts.withColumn("_neg", -F.unix_micros(F.col("first_loaded").cast("timestamp"))),
            month_first,
            ["months_balance"],
            ["_neg"],
        )
        first = read_keyed(spark, month_first).select("months_balance", "first_loaded")
        late = F.col("loaded_at") > F.col("first_loaded") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
        daily = (
            rows.join(first, "months_balance", "left")
            .groupBy(F.to_date("loaded_at").alias("load_day"))
            .agg(F.count("*").alias("n_rows"), F.count(F.when(late, 1)).alias("n_late"))
        )
        daily.write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")
        rows.unpersist()

    writer = distinct_arrivals(deliveries).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_daily_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = f"{out_dir}/batch_counts"
    if not path_exists(spark, counts) and not _any_batch(spark, counts):
        return spark.createDataFrame([], "load_day date, n_rows bigint, n_late bigint")
    per_batch = spark.read.parquet(counts)
    return per_batch.groupBy("load_day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_late").cast("bigint").alias("n_late")
    )


def _any_batch(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
