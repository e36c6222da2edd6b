"""Job outputs: score files and keyed tables that later deliveries update.

A keyed table is a folder of snapshots. A delivery is one Spark job: it joins the last snapshot
with the new rows, keeps the row with the largest order value per key, and writes the next
snapshot. Merging older rows therefore never replaces newer ones, and merging the same rows twice
changes nothing. Readers keep the snapshot they began with; a job that dies while writing leaves
one that Spark hasn't marked complete, which nobody reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.operators.aggregate import latest_per_key


def _folder(spark: SparkSession, path: str):
    """The Hadoop path and its file system, which also reach stores that only Spark can read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a committed dataset (with its _SUCCESS marker) exists at ``path``."""
    marker, fs = _folder(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def snapshots(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the complete snapshots, ascending. All but the last may go once no reader uses them."""
    root, fs = _folder(spark, target)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    numbers = sorted(int(n.removeprefix("snapshot=")) for n in names if n.startswith("snapshot="))
    return [n for n in numbers if path_exists(spark, f"{target}/snapshot={n}")]


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    """The last snapshot of a table that ``upsert_latest`` fills: one row per key."""
    return spark.read.parquet(f"{target}/snapshot={snapshots(spark, target)[-1]}")


def upsert_latest(spark: SparkSession, updates: DataFrame, target: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Merge ``updates`` into the keyed table at ``target``: per key the largest ``order`` wins. A table has one writer at a time."""
    known = snapshots(spark, target)
    rows = read_keyed(spark, target).unionByName(updates) if known else updates
    following = known[-1] + 1 if known else 0
    latest_per_key(rows, keys, order).write.mode("overwrite").parquet(f"{target}/snapshot={following}")


def format_score(col, decimals: int = 8):
    """A probability as text with a fixed number of decimals."""
    return F.format_string(f"%.{decimals}f", col)


def write_scores(df: DataFrame, path: str, key: str = "sk_id_curr", score: str = "target") -> str:
    """Write ``key,score`` as one CSV file with a header (and no index column), in key order.

    Only the two columns reach the single writer, which sorts them with spilling; everything
    before it keeps its own parallelism.
    """
    out = df.select(key, score).repartition(1).sortWithinPartitions(key)
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path
