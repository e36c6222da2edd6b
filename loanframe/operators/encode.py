"""Categorical encoders: fitted on one frame, applied to any other.

Code tables stay DataFrames (one row per category), never driver dictionaries, so the
number of categories is not bounded by driver memory. Applying a code table is a left
join on the category, with the table broadcast once its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanframe.operators.attach import attach_lookup, stored_lookup
from loanframe.operators.ranking import row_numbers
from loanframe.functions.exprs import snake


def _apply_codes(df: DataFrame, codes: DataFrame, column: str, code_name: str, value: Column, unseen) -> DataFrame:
    keyed = df.withColumn("_enc_value", value)
    out = attach_lookup(keyed, codes.withColumnRenamed(column, "_enc_value"), "_enc_value").drop("_enc_value")
    if unseen is not None:
        out = out.withColumn(code_name, F.coalesce(F.col(code_name), F.lit(unseen)))
    return out


class FirstSeenIndex:
    """Codes 0, 1, ... in order of each value's first row by ``order_by``; null and unseen get -1."""

    def __init__(self, codes: DataFrame, column: str, code_name: str):
        self.codes, self.column, self.code_name = codes, column, code_name

    @classmethod
    def fit(cls, df: DataFrame, column: str, order_by: str, code_name: str | None = None) -> "FirstSeenIndex":
        code_name = code_name or f"{column}_code"
        first = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(order_by).alias("_first"))
        ranked = row_numbers(first, "_first", "_rn")
        codes = ranked.select(F.col(column), (F.col("_rn") - 1).cast("int").alias(code_name))
        return cls(codes, column, code_name)

    def apply(self, df: DataFrame) -> DataFrame:
        return _apply_codes(df, self.codes, self.column, self.code_name, F.col(self.column), -1)


class SortedIndex:
    """Codes 0, 1, ... by code-point order of the text; null is the class ``null_token``; unseen -1."""

    def __init__(self, codes: DataFrame, column: str, code_name: str, null_token: str):
        self.codes, self.column, self.code_name, self.null_token = codes, column, code_name, null_token

    @classmethod
    def fit(cls, df: DataFrame, column: str, code_name: str | None = None, null_token: str = "nan") -> "SortedIndex":
        code_name = code_name or f"{column}_code"
        values = df.select(F.coalesce(F.col(column).cast("string"), F.lit(null_token)).alias(column)).distinct()
        ranked = row_numbers(values, column, "_rn", text=True)
        codes = ranked.select(F.col(column), (F.col("_rn") - 1).cast("int").alias(code_name))
        return cls(codes, column, code_name, null_token)

    def apply(self, df: DataFrame) -> DataFrame:
        value = F.coalesce(F.col(self.column).cast("string"), F.lit(self.null_token))
        return _apply_codes(df, self.codes, self.column, self.code_name, value, -1)


class FrequencyEncode:
    """Share of fitted rows holding each value (denominator: all fitted rows, nulls included)."""

    def __init__(self, shares: DataFrame, column: str, name: str):
        self.shares, self.column, self.name = shares, column, name

    @classmethod
    def fit(cls, df: DataFrame, column: str, name: str | None = None) -> "FrequencyEncode":
        name = name or f"{column}_frequency"
        total = df.count()
        shares = (
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg((F.count("*") / F.lit(float(total))).alias(name))
        )
        return cls(shares, column, name)

    def apply(self, df: DataFrame) -> DataFrame:
        return _apply_codes(df, self.shares, self.column, self.name, F.col(self.column), None)


class ValueEncode:
    """A statistic of a numeric column per category (mean by default), attached by category."""

    def __init__(self, stats: DataFrame, column: str, name: str):
        self.stats, self.column, self.name = stats, column, name

    @classmethod
    def fit(cls, df: DataFrame, column: str, value: str, name: str, func=F.avg) -> "ValueEncode":
        stats = df.where(F.col(column).isNotNull()).groupBy(column).agg(func(F.col(value).cast("double")).alias(name))
        return cls(stats, column, name)

    def apply(self, df: DataFrame) -> DataFrame:
        return _apply_codes(df, self.stats, self.column, self.name, F.col(self.column), None)


def one_hot(column: str, categories: Sequence[str], prefix: str | None = None) -> list[Column]:
    """One 0/1 int column per category; null or other values give all zeros."""
    prefix = f"{column}_" if prefix is None else prefix
    return [
        F.coalesce((F.col(column) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}{snake(v)}") for v in categories
    ]


class TargetEncode:
    """The smoothed mean label of each value of several text columns, taken from other rows only.

    A row of fold f gets the means of the rows outside f, so no row's own label reaches its value;
    a row without fold gets those of all rows. With s positives among the n other rows of its value
    and p their overall mean, the value is (s + p) / (n + 1). Null is a value of its own.
    """

    def __init__(self, means: DataFrame, overall: dict[int, float | None], columns: Sequence[str]):
        self.means, self.overall, self.columns = means, overall, list(columns)

    @staticmethod
    def _long(df: DataFrame, columns: Sequence[str], *keep: Column) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("_name"), F.concat(F.lit("="), F.col(c).cast("string")).alias("_value")) for c in columns))
        long = df.select(*keep, F.explode(pairs).alias("_pair"))
        return long.select(*(c for c in long.columns if c != "_pair"), "_pair._name", F.coalesce("_pair._value", F.lit("")).alias("_value"))

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], label: str, fold: str) -> "TargetEncode":
        parts = {r["fold"]: r for r in df.groupBy(F.col(fold).alias("fold")).agg(F.count("*").alias("n"), F.sum(label).alias("s")).collect()}  # one row per fold
        n, s = sum(r["n"] for r in parts.values()), sum(r["s"] for r in parts.values())
        others = {None: (n, s)} | {f: (n - r["n"], s - r["s"]) for f, r in parts.items()}
        overall = {-1 if f is None else f: s / n if n else None for f, (n, s) in others.items()}
        counts = cls._long(df, columns, F.col(fold).cast("int").alias("_fold"), F.col(label).alias("_label"))
        counts = counts.groupBy("_name", "_value", "_fold").agg(F.count("*").alias("_n"), F.sum("_label").alias("_s"))
        every = Window.partitionBy("_name", "_value")  # one row per fold
        own = counts.select("_name", "_value", "_fold", (F.sum("_n").over(every) - F.col("_n")).alias("_n"), (F.sum("_s").over(every) - F.col("_s")).alias("_s"))
        whole = counts.groupBy("_name", "_value").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
        return cls(own.unionByName(whole.withColumn("_fold", F.lit(-1))), overall, columns)

    def apply(self, df: DataFrame, key: str, fold: str, prefix: str = "te_") -> DataFrame:
        """(key, one column per encoded column); ``key`` is unique. Values that no other row has get the overall mean."""
        rows = self._long(df, self.columns, F.col(key), F.coalesce(F.col(fold), F.lit(-1)).cast("int").alias("_fold"))
        found = rows.join(stored_lookup(self.means), ["_name", "_value", "_fold"], "left")
        p = F.element_at(F.create_map(*(F.lit(x).cast(t) for f, v in self.overall.items() for x, t in ((f, "int"), (v, "double")))), F.col("_fold"))
        value = (F.coalesce("_s", F.lit(0)) + p) / (F.coalesce("_n", F.lit(0)) + 1)
        return found.groupBy(key).agg(*(F.max(F.when(F.col("_name") == c, value)).alias(f"{prefix}{c}") for c in self.columns))
