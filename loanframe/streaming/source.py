"""Delivery folders read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def wave_bytes(spark: SparkSession) -> int:
    """Bytes one wave of scan tasks reads: ``spark.sql.files.maxPartitionBytes`` times the
    default parallelism, so a micro-batch keeps every core busy once and grows with the cluster."""
    split = spark.conf.get("spark.sql.files.maxPartitionBytes", "128m")
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(split)
    return int(size) * max(1, spark.sparkContext.defaultParallelism)


def delivery_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (any depth), oldest first.

    A micro-batch takes ``files_per_batch`` files when given, otherwise files up to
    ``bytes_per_batch`` (default: one wave of scan tasks, see ``wave_bytes``).
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    else:
        reader = reader.option("maxBytesPerTrigger", int(bytes_per_batch or wave_bytes(spark)))
    return reader.parquet(folder)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint) rather
    than in executor heap, unless the session already names a state store provider.

    Per-loan state grows with the number of loans, which heap-backed state cannot hold at
    scale. The provider is recorded in a query's checkpoint, so a restarted query keeps it.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
