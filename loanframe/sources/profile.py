"""Column profile of loaded tables, to compare a delivery with its source."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cell(field: T.StructField) -> Column:
    """One value as a whole number, a real number or text; all three are null if it is missing.

    Numbers stay numbers: they take less room than their text and need no formatting.
    """
    value = F.col(f"`{field.name}`")
    whole, real, text = F.lit(None).cast("long"), F.lit(None).cast("double"), F.lit(None).cast("string")
    if isinstance(field.dataType, T.IntegralType):
        whole = value.cast("long")
    elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        real = F.when(~F.isnan(value), F.when(value == 0, F.lit(0.0)).otherwise(value)).cast("double")  # -0 equals 0
    else:
        text = F.nullif(value.cast("string"), F.lit(""))
        if isinstance(field.dataType, T.DecimalType):  # its text tells apart what a double can't
            real = value.cast("double")
    return F.struct(whole.alias("whole"), real.alias("real"), text.alias("text"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, missing values (null, NaN or empty text), distinct values, smallest and largest number.

    All columns are counted together, one row per distinct value, with partial counts before the
    shuffle, so a very common value costs no more than a rare one.
    """
    cells = df.select(F.posexplode(F.array(*[_cell(f) for f in df.schema.fields])).alias("at", "c")).select("at", "c.*")
    values = cells.groupBy("at", "whole", "real", "text").agg(F.count("*").alias("n"))
    # A table without rows still has its columns: each gets a missing value that occurs no times.
    none = df.sparkSession.createDataFrame(pa.table({"at": pa.array(range(len(df.columns)), pa.int32()), "n": pa.array([0] * len(df.columns), pa.int64())}))
    missing = F.col("whole").isNull() & F.col("real").isNull() & F.col("text").isNull()
    number = F.coalesce("real", F.col("whole").cast("double"))
    found = values.unionByName(none, allowMissingColumns=True).groupBy("at").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(missing, F.col("n"))).alias("n_missing"),
        F.count(F.when(~missing, 1)).alias("n_distinct"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )
    names = F.array(*[F.lit(c) for c in df.columns])
    return found.select(names[F.col("at")].alias("column_name"), "n_rows", "n_missing", "n_distinct", "min_value", "max_value")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The column profiles of several tables, one row per table and column."""
    parts = [profile_columns(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
