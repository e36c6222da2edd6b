"""CSV round trip and column profile on rows built here, with values that CSV easily spoils."""

import datetime
import math

from pyspark.sql import functions as F

from loanframe.operators.attach import attach_count, attach_lookup
from loanframe.session import fresh_dir
from loanframe.sources.profile import profile_columns
from loanframe.sources.tables import CSV_FORMAT, read_table

SCHEMA = "k long, x double, s string, t timestamp"
TIME = datetime.datetime(2024, 3, 31, 2, 30, 0, 123456)
ROWS = [
    (1, 0.1, " padded\t", TIME),
    (2, -0.0, 'quote " and, comma', None),
    (3, 0.0, "back\\slash", TIME),
    (4, math.nan, "two\r\nlines\n", TIME),
    (5, None, "", TIME),
    (6, 1e300, None, TIME),
    (7, -5.5, "NA", TIME),
    (7, -5.5, "null", TIME),
    (8, 2.0, "\u0416\u4e2d", TIME + datetime.timedelta(microseconds=1)),
]


def test_csv_keeps_every_value(spark):
    folder = fresh_dir(spark, "test-csv")
    rows = spark.createDataFrame(ROWS, SCHEMA)
    rows.write.options(**CSV_FORMAT, quoteAll=True).csv(f"{folder}/t.csv")
    back = read_table(spark, folder, "t", "csv", rows.schema, null_values="")
    want = [(k, None if x is None or math.isnan(x) else x, s or None, t) for k, x, s, t in ROWS]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)


def test_profile_counts_missing_and_distinct_values(spark):
    got = {r["column_name"]: tuple(r)[1:] for r in profile_columns(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {
        "k": (9, 0, 8, 1.0, 8.0),
        "x": (9, 2, 5, -5.5, 1e300),
        "s": (9, 2, 7, None, None),
        "t": (9, 1, 2, None, None),
    }
    empty = profile_columns(spark.createDataFrame([], SCHEMA)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, 0, None, None)}


def test_profile_tells_apart_values_that_a_double_or_a_rounded_text_would_merge(spark):
    rows = [(2**53, "1.10", 0.5, True), (2**53 + 1, "12345678901234567.01", -0.0, True), (None, "12345678901234567.02", 0.0, None), (-1, None, math.nan, False)]
    df = spark.createDataFrame(rows, "`a.b` long, d string, f double, y boolean").selectExpr("`a.b`", "cast(d as decimal(20, 2)) d", "cast(f as float) f", "y")
    got = {r["column_name"]: tuple(r)[1:] for r in profile_columns(df.unionAll(df)).collect()}
    assert got == {
        "a.b": (8, 2, 3, -1.0, float(2**53)),
        "d": (8, 2, 3, 1.1, 12345678901234567.0),
        "f": (8, 2, 2, 0.0, 0.5),
        "y": (8, 2, 2, None, None),
    }


def test_profile_reads_a_table_once_without_joins_and_keeps_numbers_as_numbers(spark):
    df = spark.range(10).selectExpr("id", "id / 2 AS half")
    plan = profile_columns(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 1 and "Join" not in plan and "as string" not in plan


def test_counts_reach_rows_of_heavy_and_other_keys(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 700, F.lit(0)).otherwise(F.col("id") % 7).alias("k"), "id")
    rows = rows.unionByName(spark.createDataFrame([(None, 5000)], "k long, id long"))
    counts = rows.groupBy("k").agg(F.count("*").alias("n"))
    got = {r["id"]: r["n"] for r in attach_count(rows, "k", counts, "n", heavy=2).collect()}
    sizes = {r["k"]: r["n"] for r in counts.collect()}
    assert got == {r["id"]: sizes[r["k"]] for r in rows.where("k IS NOT NULL").collect()}


def test_lookup_joins_agree_on_both_sides_of_the_broadcast_bound(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "c"), (5, "a")], "k int, c string")
    means = spark.createDataFrame([("a", 1.5), ("b", None)], "c string, m double")
    for bound in (1, 2):
        got = {r["k"]: r["m"] for r in attach_lookup(rows, means, "c", max_broadcast=bound).collect()}
        assert got == {1: 1.5, 2: None, 3: None, 4: None, 5: 1.5}
