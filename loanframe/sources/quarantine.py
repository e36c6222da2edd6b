"""CSV deliveries with declared types: sound records apart from malformed ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanframe.session import fresh_dir
from loanframe.sources.tables import CSV_FORMAT, nan_to_null

RAW = "_raw_record"


@dataclass
class CheckedDelivery:
    """``sound`` has the declared columns. ``quarantine`` has them as far as they could be read, the raw record and the reason."""

    sound: DataFrame
    quarantine: DataFrame


def read_checked_csv(spark: SparkSession, path: str, schema: T.StructType) -> CheckedDelivery:
    """Read CSV files with a header line; no record is lost, and no malformed value becomes a silent null.

    Reasons: ``short`` or ``long`` for a record with too few or too many fields, else ``value`` for one that
    doesn't fit its column's type. An empty field is a missing value. Both tables are stored, since Spark
    tells malformed records only while it reads whole ones.
    """
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField(RAW, T.StringType())]))
    rows = reader.options(**CSV_FORMAT, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW).csv(path)
    # Separators count outside quotes only; a doubled quote ends one quoted part and begins the next.
    plain = F.regexp_replace(RAW, '"[^"]*+"', "")
    fields = F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit(""))) + 1
    reason = F.when(fields < len(schema), "short").when(fields > len(schema), "long").otherwise("value")
    stored = fresh_dir(spark, "checked_csv")
    rows.withColumn("reason", F.when(F.col(RAW).isNotNull(), reason)).write.partitionBy("reason").parquet(stored)
    back = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("reason", T.StringType())])).parquet(stored)
    return CheckedDelivery(nan_to_null(back.where("reason IS NULL").drop(RAW, "reason")), back.where("reason IS NOT NULL"))
