"""Joining statistics back to the rows they were taken from, when a few keys own many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanframe.session import work_root

HEAVY_KEYS = 1000
BROADCAST_ROWS = 100_000


def stored_lookup(lookup: DataFrame, max_broadcast: int = BROADCAST_ROWS) -> DataFrame:
    """``lookup`` stored and ready to be joined: with up to ``max_broadcast`` rows it is marked for broadcast."""
    work_root(lookup.sparkSession)
    stored = lookup.checkpoint()
    return F.broadcast(stored) if stored.limit(max_broadcast + 1).count() <= max_broadcast else stored


def attach_lookup(df: DataFrame, lookup: DataFrame, on: str, max_broadcast: int = BROADCAST_ROWS) -> DataFrame:
    """Left join a table with one row per category, such as codes or means.

    The table is stored first and its rows are counted: up to ``max_broadcast`` it is broadcast, so
    ``df`` is not shuffled by a column with few values. A longer one is joined by a shuffle in
    which adaptive execution can split a very common category.
    """
    return df.join(stored_lookup(lookup, max_broadcast), on, "left")


def attach_count(detail: DataFrame, key: str, counts: DataFrame, count: str, heavy: int = HEAVY_KEYS) -> DataFrame:
    """Give every detail row the ``count`` of its key; ``counts`` has one row per key of ``detail``.

    Adaptive execution does not split a skewed join when one side is an aggregate, so the rows of
    the ``heavy`` keys with most rows get their count from a broadcast and are never shuffled.
    Any other key has less than a ``heavy``-th of the rows. Null keys are dropped, as in an inner join.
    """
    top = counts.where(F.col(key).isNotNull()).orderBy(F.desc(count), key).limit(heavy)
    top = top.select(key, F.col(count).alias("_heavy_count"))
    marked = detail.join(F.broadcast(top), key, "left")
    known = marked.where("_heavy_count IS NOT NULL").withColumnRenamed("_heavy_count", count)
    others = marked.where("_heavy_count IS NULL").drop("_heavy_count").join(counts.select(key, count), key)
    return known.unionByName(others)
