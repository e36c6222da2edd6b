"""Per-entity aggregates over detail tables.

All of them are hash aggregates: Spark computes partial results inside every map task
before the shuffle, so an entity that owns a large share of the rows still sends only
one partial row per task. Several statistics are always fused into one ``agg`` so a
detail table is scanned and shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """Collapse re-delivered rows.

    With ``key`` (columns whose equality already means an exact copy) the shuffle hashes
    only those columns; without it the whole row is the key.
    """
    if key is None:
        return df.distinct()
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key keep the row with the largest ``order`` values (compared left to right).

    Planned as ``max(struct(order..., rest...))``: a hash aggregate with map-side partial
    results instead of a window sort.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in df.columns if c not in keys]).select(
        *df.columns
    )


def group_mean(columns: Iterable[str], prefix: str = "", name: str = "mean") -> list[Column]:
    """``avg`` of each column, named ``{prefix}{name}_{column}``; null when all are null."""
    return [F.avg(F.col(c).cast("double")).alias(f"{prefix}{name}_{c}") for c in columns]


def count_where(cond: Column, name: str) -> Column:
    """Rows meeting ``cond`` (null counts as not met), bigint."""
    return F.count(F.when(cond, F.lit(1))).alias(name)


def sum_or_zero(col: Column | str, name: str) -> Column:
    """Sum skipping nulls, 0 when nothing is present."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(name)


def distinct_with_null(col: Column | str, name: str) -> Column:
    """Distinct values, plus one when any row is null (missing counted as its own class)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.count_distinct(c) + F.max(c.isNull().cast("int"))).cast("bigint").alias(name)


def latest_of(order: Sequence[Column | str], values: Mapping[str, Column | str], name: str = "_latest") -> Column:
    """Struct of ``values`` taken from the row with the largest ``order`` tuple."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    vals = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in values.items()]
    return F.max(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)], *vals)).alias(name)
