"""Exact global order statistics without a single-partition sort.

Running totals (and from them row numbers, folds of consecutive keys, ROC curves and
exact AUC) need a total order. A plain window without ``partitionBy`` moves every row to
one task. Here a numeric key that is monotone in the order is cut into range buckets at
approximate quantiles, each bucket is ordered in its own task, and the few bucket totals
are prefix-summed into per-bucket offsets. Equal keys always land in the same bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanframe.session import work_root

_ORD = "_rk_ord"
_KEY = "_rk_key"
_BKT = "_rk_bucket"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _position(work: DataFrame, bounds: Column, n: int) -> DataFrame:
    """Add how many of the sorted, distinct bounds (at most ``n - 1``) lie strictly below the key.

    A binary search unrolled into ``log2(n)`` projections of array lookups, so each row costs
    a few comparisons however many buckets there are.
    """
    key = F.col(_KEY)
    work = work.withColumns({"_rk_b": bounds, _BKT: F.lit(0)})
    step = 1
    while step * 2 < n:
        step *= 2
    while step >= 1:
        probe = F.col(_BKT) + F.lit(step)
        below = (probe <= F.size("_rk_b")) & (F.element_at("_rk_b", probe) < key)
        work = work.withColumn(_BKT, F.when(below, probe).otherwise(F.col(_BKT)))
        step //= 2
    return work.drop("_rk_b")


def _with_buckets(work: DataFrame, groups: Sequence[str], n: int) -> DataFrame:
    """Bucket id from approximate quantile bounds (n - 1 per group)."""
    if n == 1:
        return work.withColumn(_BKT, F.lit(0))
    probs = [i / n for i in range(1, n)]
    if not groups:
        bounds = sorted(set(work.approxQuantile(_KEY, probs, 1.0 / (4 * n))))
        arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
        return _position(work, arr, n)
    # Quantiles come back in ascending order, so the distinct bounds stay sorted.
    per_group = work.groupBy(*groups).agg(
        F.array_distinct(F.percentile_approx(F.col(_KEY), F.array(*[F.lit(p) for p in probs]), 40 * n)).alias("_rk_g")
    )
    renamed = per_group.select(*[F.col(g).alias(f"_rk_g{i}") for i, g in enumerate(groups)], "_rk_g")
    # Both the running sums and the bucket totals use these bounds. Stored once, they stay the same
    # when a lost executor makes Spark repeat a part of the work.
    work_root(work.sparkSession)
    per_group = per_group.checkpoint()
    # One row per group with n - 1 bounds: small, so adaptive execution broadcasts it.
    # Null-safe, so a null group is ranked like any other.
    cond = [work[g].eqNullSafe(renamed[f"_rk_g{i}"]) for i, g in enumerate(groups)]
    work = work.join(renamed, cond, "inner").drop(*[f"_rk_g{i}" for i in range(len(groups))])
    return _position(work, F.col("_rk_g"), n).drop("_rk_g")


def _text_key(col: Column) -> Column:
    """Numeric key from the first seven UTF-8 bytes: monotone in code-point order of the text."""
    hexed = F.rpad(F.hex(F.substring(F.encode(col, "UTF-8"), 1, 7)), 14, "0")
    return F.conv(hexed, 16, 10).cast("double")


def running_totals(
    df: DataFrame,
    order: str | Column,
    sums: dict[str, Column | str],
    groups: Iterable[str] = (),
    descending: bool = False,
    buckets: int | None = None,
    text: bool = False,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running sums ``{name: value}`` in the order of ``order`` within ``groups``.

    ``order``, followed by the ``ties`` columns (ascending), must be unique within a group. It is
    numeric, or text (``text=True``) ordered by code point.
    """
    groups = list(groups)
    key = F.col(order) if isinstance(order, str) else order
    if text:
        if descending:
            raise ValueError("descending text order is not supported")
        work = df.withColumns({_ORD: key, _KEY: _text_key(key)})
    else:
        ordered = -key if descending else key
        work = df.withColumns({_ORD: ordered, _KEY: ordered.cast("double")})
    if ties:
        work = work.withColumn(_ORD, F.struct(_ORD, *ties))
    sums = {name: (F.col(v) if isinstance(v, str) else v) for name, v in sums.items()}
    work = work.withColumns({f"_rk_v_{name}": v for name, v in sums.items()})
    work = _with_buckets(work, groups, _bucket_count(df, buckets))
    inner = Window.partitionBy(*groups, _BKT).orderBy(_ORD).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = work.withColumns({f"_rk_l_{n}": F.sum(f"_rk_v_{n}").over(inner) for n in sums})
    totals = work.groupBy(*groups, _BKT).agg(*[F.sum(f"_rk_v_{n}").alias(f"_rk_t_{n}") for n in sums])
    before = Window.partitionBy(*groups).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_rk_j{i}") for i, g in enumerate(groups)],
        F.col(_BKT).alias("_rk_jb"),
        *[F.coalesce(F.sum(f"_rk_t_{n}").over(before), F.lit(0)).alias(f"_rk_o_{n}") for n in sums],
    )
    cond = [local[g].eqNullSafe(offsets[f"_rk_j{i}"]) for i, g in enumerate(groups)]
    out = local.join(offsets, [*cond, local[_BKT] == offsets["_rk_jb"]], "inner")
    out = out.withColumns({n: F.col(f"_rk_l_{n}") + F.col(f"_rk_o_{n}") for n in sums})
    return out.drop(*[c for c in out.columns if c.startswith("_rk_")])


def row_numbers(
    df: DataFrame, order: str, name: str = "row_number", groups: Iterable[str] = (), text: bool = False
) -> DataFrame:
    """1-based position of each row in ``order`` (unique within ``groups``) as bigint."""
    out = running_totals(df, order, {name: F.lit(1).cast("bigint")}, groups, text=text)
    return out.withColumn(name, F.col(name).cast("bigint"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a bounded top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)
