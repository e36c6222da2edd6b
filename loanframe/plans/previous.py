"""Features from earlier applications at the same lender (previous_application)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.functions.exprs import DAY_SENTINEL, PREV_STATUSES, snake
from loanframe.operators.aggregate import group_mean, latest_of
from loanframe.operators.encode import one_hot
from loanframe.sources.tables import KEY, numeric_columns, read_table

PREV_KEYS = ("sk_id_prev", KEY)
# Day columns of previous applications that use the no-value sentinel.
PREV_DAY_COLUMNS = ("days_first_drawing", "days_first_due", "days_last_due_1st_version", "days_last_due", "days_termination")


def _prev(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "previous_application")


def prev_app_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of applications, share of each decision status, mean requested and granted amounts."""
    p = _prev(spark, data_dir)
    shares = [
        F.avg(F.coalesce((F.col("name_contract_status") == F.lit(s)).cast("double"), F.lit(0.0))).alias(
            f"prev_share_{snake(s)}"
        )
        for s in PREV_STATUSES
    ]
    return p.groupBy(KEY).agg(
        F.count("*").alias("prev_count"),
        *shares,
        F.avg("amt_application").alias("prev_mean_amt_application"),
        F.avg("amt_credit").alias("prev_mean_amt_credit"),
    )


PREV_APP_STATUS_SHARES_SQL = f"""
SELECT sk_id_curr, count(*) AS prev_count,
  {", ".join(f"avg(CASE WHEN name_contract_status = '{s}' THEN 1.0 ELSE 0.0 END) AS prev_share_{snake(s)}" for s in PREV_STATUSES)},
  avg(amt_application) AS prev_mean_amt_application, avg(amt_credit) AS prev_mean_amt_credit
FROM previous_application GROUP BY 1
"""


def prev_app_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric column per applicant, prefixed ``prev_mean_`` (sentinels as stored)."""
    p = _prev(spark, data_dir)
    cols = numeric_columns(p, exclude=PREV_KEYS)
    return p.groupBy(KEY).agg(*group_mean(cols, prefix="prev_"))


PREV_NUMERIC_COLUMNS = (
    "amt_annuity", "amt_application", "amt_credit", "amt_down_payment", "amt_goods_price", "hour_appr_process_start",
    "nflag_last_appl_in_day", "rate_down_payment", "days_decision", "sellerplace_area", "cnt_payment",
    "days_first_drawing", "days_first_due", "days_last_due_1st_version", "days_last_due", "days_termination",
    "nflag_insured_on_approval",
)
PREV_APP_NUMERIC_MEANS_SQL = f"""
SELECT sk_id_curr, {", ".join(f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS prev_mean_{c}" for c in PREV_NUMERIC_COLUMNS)}
FROM previous_application GROUP BY 1
"""


def prev_latest_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and contract type of the most recent application (largest days_decision, then sk_id_prev)."""
    p = _prev(spark, data_dir)
    latest = p.groupBy(KEY).agg(
        latest_of(
            ["days_decision", "sk_id_prev"],
            {"s": "name_contract_status", "t": "name_contract_type", "d": "days_decision"},
            "l",
        )
    )
    return latest.select(
        KEY,
        F.col("l.s").alias("latest_prev_status"),
        F.col("l.t").alias("latest_prev_contract_type"),
        F.col("l.d").cast("bigint").alias("latest_days_decision"),
    )


PREV_LATEST_DECISION_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_decision DESC, sk_id_prev DESC) AS rn
           FROM previous_application)
SELECT sk_id_curr, name_contract_status AS latest_prev_status, name_contract_type AS latest_prev_contract_type,
       days_decision AS latest_days_decision
FROM r WHERE rn = 1
"""


def prev_status_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per decision status for every application."""
    p = _prev(spark, data_dir)
    return p.select("sk_id_prev", *one_hot("name_contract_status", PREV_STATUSES, prefix="status_"))


PREV_STATUS_ONE_HOT_SQL = f"""
SELECT sk_id_prev, {", ".join(f"CAST(coalesce(name_contract_status = '{s}', false) AS INTEGER) AS status_{snake(s)}" for s in PREV_STATUSES)}
FROM previous_application
"""


def prev_days_sentinel_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day columns with the no-value sentinel turned into null, and how many held it."""
    p = _prev(spark, data_dir)
    is_sentinel = {c: F.col(c) >= DAY_SENTINEL for c in PREV_DAY_COLUMNS}
    count = sum(F.coalesce(cond.cast("int"), F.lit(0)) for cond in is_sentinel.values())
    return p.select(
        "sk_id_prev",
        *[F.when(~is_sentinel[c], F.col(c)).alias(c) for c in PREV_DAY_COLUMNS],
        count.cast("int").alias("sentinel_count"),
    )


PREV_DAYS_SENTINEL_NULLS_SQL = f"""
SELECT sk_id_prev, {", ".join(f"CASE WHEN {c} >= 365243 OR isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in PREV_DAY_COLUMNS)},
  CAST({" + ".join(f"coalesce(({c} >= 365243 AND NOT isnan({c}))::INT, 0)" for c in PREV_DAY_COLUMNS)} AS INTEGER) AS sentinel_count
FROM previous_application
"""
