"""Folds and hold-outs.

Hashed splits depend only on (seed, key), so they do not change with partitioning,
reruns or added rows. Contiguous folds come from an exact global row number computed
with range buckets (see ``ranking``), never from a single-partition sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanframe.operators.ranking import row_numbers


def unit_hash(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) from md5(seed:key); the same in every engine that has md5."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))


def hashed_fold(key: Column | str, k: int, seed: int) -> Column:
    """Fold 0..k-1 from md5(seed:key)."""
    kk = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), kk.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(k)).cast("int")


def holdout_flag(key: Column | str, fraction: float, seed: int) -> Column:
    """True for a seeded ``fraction`` of keys."""
    return unit_hash(key, seed) < F.lit(fraction)


def contiguous_folds(df: DataFrame, key: str, k: int, name: str = "fold") -> DataFrame:
    """k folds of consecutive keys: the first n mod k folds hold one row more.

    ``key`` must be unique. n is one number from a count; ranks are exact and distributed.
    """
    n = df.count()
    ranked = row_numbers(df, key, "_pos")
    return ranked.withColumn(name, contiguous_fold_of(F.col("_pos") - 1, n, k)).drop("_pos")


def contiguous_fold_of(pos0: Column, n: int, k: int) -> Column:
    """Fold of a 0-based position among n rows in k contiguous folds."""
    q, r = divmod(n, k)
    big = (q + 1) * r
    if q == 0:
        return pos0.cast("int")
    return (
        F.when(pos0 < F.lit(big), F.floor(pos0 / F.lit(q + 1)))
        .otherwise(F.lit(r) + F.floor((pos0 - F.lit(big)) / F.lit(q)))
        .cast("int")
    )


def fold_roles(folded: DataFrame, k: int, fold: str = "fold") -> DataFrame:
    """One row per (fold i, row): role 'valid' when the row is in fold i, else 'train'."""
    out = folded.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    out = out.withColumn("role", F.when(F.col("_i") == F.col(fold), F.lit("valid")).otherwise(F.lit("train")))
    return out.drop(fold).withColumnRenamed("_i", fold)
