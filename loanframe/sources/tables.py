"""Reading the credit tables.

Every table is one Parquet (or CSV) dataset named after the table inside a data folder.
Scans are lazy, so only the columns and rows a plan needs reach the reader: Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPLICANT_TABLES = ("application_train", "application_test")
DETAIL_TABLES = ("bureau", "previous_application", "pos_cash_balance", "credit_card_balance")
KEY = "sk_id_curr"
LABEL = "target"


# CSV with every value kept as it is: quotes are doubled, white space and line breaks stay, and
# timestamps keep their microseconds. The same options write and read it.
CSV_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into null in floating columns, so that means, counts and comparisons skip it."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    wanted = floating if columns is None else floating & set(columns)
    if not wanted:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in wanted})


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    null_values: str = "NA",
    clean_nan: bool = True,
) -> DataFrame:
    """Scan one table; a declared schema replaces inference, NaN becomes null in floating columns.

    In CSV files ``null_values`` stands for a missing value. Values may hold line breaks, so a
    CSV file is read by one task; large tables come as many files.
    """
    path = table_path(data_dir, name, fmt)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_FORMAT, multiLine=True, nullValue=null_values, inferSchema=schema is None)
        df = reader.csv(path)
    else:
        df = reader.format(fmt).load(path)
    return nan_to_null(df) if clean_nan else df


def applicants(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Train and test applicants in one frame with an ``is_train`` flag; ``target`` is null for test."""
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    if columns is not None:
        cols = list(dict.fromkeys([KEY, *columns]))
        train = train.select(*[c for c in cols if c in train.columns])
        test = test.select(*[c for c in cols if c in test.columns])
    train = train.withColumn("is_train", F.lit(True))
    test = test.withColumn("is_train", F.lit(False))
    return train.unionByName(test, allowMissingColumns=True)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric columns in schema order, leaving out ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of string columns in schema order, leaving out ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Columns whose lower-case name contains a match of the regular expression ``pattern``."""
    import re

    rx = re.compile(pattern)
    return [c for c in df.columns if rx.search(c.lower())]
