"""Shared helpers: whole-text functions over Arrow batches, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanframe.session import fresh_dir

SPARK_TYPES = {
    "long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(), "boolean": T.BooleanType(),
    "longs": T.ArrayType(T.LongType()), "strings": T.ArrayType(T.StringType()), "doubles": T.ArrayType(T.DoubleType()),
}
ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(),
    "longs": pa.list_(pa.int64()), "strings": pa.list_(pa.string()), "doubles": pa.list_(pa.float64()),
}
# Texts handled at once by one Python call, so that working memory follows the texts, not the batch.
SLICE_ROWS = 256


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hashed_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most about ``rows`` rows of ``df``, chosen by a hash of their id; all that have an id if there are no more.

    Rows without id are never chosen: they share one hash, so they would come all together or not at all.
    """
    known = df.where(F.col(id_col).isNotNull())
    share = min(1.0, rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) <= int(share * (1 << 30)))


def map_texts(
    df: DataFrame,
    keep: Sequence[str],
    text: str,
    fields: dict[str, str],
    make: Callable[[], Callable[[list[str]], Sequence[Sequence]]],
) -> DataFrame:
    """``keep`` columns plus one column per entry of ``fields`` (name -> type), computed from whole texts.

    ``make`` runs once per task and returns the function that turns a list of texts into one
    list per field. A null text counts as empty. Kept columns pass through unchanged.
    """
    keep = list(keep)
    schema = T.StructType([T.StructField(c, df.schema[c].dataType) for c in keep] + [T.StructField(n, SPARK_TYPES[t]) for n, t in fields.items()])
    at_text = keep.index(text) if text in keep else len(keep)
    kinds, names = [ARROW_TYPES[t] for t in fields.values()], [*keep, *fields]

    def run(batches):
        fn = make()
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                part = whole.slice(at, SLICE_ROWS)
                texts = ["" if t is None else t for t in part.column(at_text).to_pylist()]
                out = [pa.array(c, k) for c, k in zip(fn(texts), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *out], names=names)

    extra = [] if text in keep else [df[text].alias("_text")]
    return df.select(*[df[c] for c in keep], *extra).mapInArrow(run, schema)


def save(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work space and read it back.

    This cuts lineage: a later stage, or a retry after a lost executor, reads the stored
    rows instead of computing them again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
