"""Figures over many deliveries that are updated without reading old rows again.

Each month of delivery is stored as one row: an exact count and two sketches, one of the distinct
ids (HyperLogLog) and one of a number's distribution (KLL). Sketches can be merged, so the figures
up to a month come from the stored rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanframe.sources.sinks import read_keyed, snapshots, upsert_latest

# 2 ** 14 registers: a standard error of 0.8 % on distinct counts. K of 800: a rank error of 0.4 % on quantiles.
LOG_REGISTERS, KLL_K = 14, 800


def summarise_deliveries(rows: DataFrame, store: str, loaded_at: str, id_col: str, value: str) -> None:
    """Store a summary of every month in ``rows`` that ``store`` doesn't have yet.

    A month is summarised once its delivery is complete; months already stored are not read. Exact copies
    of a row count once; they share a month, as they carry the same time.
    """
    spark = rows.sparkSession
    month = F.trunc(F.col(loaded_at), "month")
    if snapshots(spark, store):
        known = [r[0] for r in read_keyed(spark, store).select("load_month").collect()]  # one row per month
        rows = rows.where(~month.isin(known))
    summary = rows.distinct().groupBy(month.alias("load_month")).agg(
        F.count("*").alias("n"), F.hll_sketch_agg(id_col, LOG_REGISTERS).alias("ids"), F.kll_sketch_agg_double(F.col(value).cast("double"), KLL_K).alias("numbers"),
    )
    upsert_latest(spark, summary, store, ["load_month"], ["n"])


def running_figures(spark: SparkSession, store: str) -> DataFrame:
    """(load_month, n_rows, n_ids, median, p90) over all rows loaded in a month or before it; one row per stored month."""
    upto = Window.orderBy("load_month")  # one small row per month
    merged = read_keyed(spark, store).select(
        "load_month", F.sum("n").over(upto).alias("n_rows"), F.hll_union_agg("ids").over(upto).alias("ids"), F.kll_merge_agg_double("numbers").over(upto).alias("numbers"),
    )
    quantile = lambda rank: F.when(F.kll_sketch_get_n_double("numbers") > 0, F.kll_sketch_get_quantile_double("numbers", F.lit(rank)))
    return merged.select("load_month", "n_rows", F.hll_sketch_estimate("ids").alias("n_ids"), quantile(0.5).alias("median"), quantile(0.9).alias("p90"))
