"""Features from monthly balances of point-of-sale/cash loans and of credit cards.

Point-of-sale rows may be delivered twice as exact copies, so counts collapse whole rows.
Card rows may be restated later: for each (loan, month) only the delivery with the largest
``loaded_at`` is valid. Picking it is a hash aggregate of ``max(struct(loaded_at, ...))``
(partial results before the shuffle) rather than a sorted window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanframe.functions.exprs import ratio
from loanframe.operators.aggregate import distinct_rows, distinct_with_null, group_mean, latest_per_key
from loanframe.operators.summaries import running_figures, summarise_deliveries
from loanframe.session import fresh_dir
from loanframe.sources.tables import KEY, read_table

CARD_KEY = ("sk_id_prev", "months_balance")
POS_MEAN_COLUMNS = ("months_balance", "cnt_instalment", "cnt_instalment_future", "sk_dpd", "sk_dpd_def")
CARD_MEAN_COLUMNS = (
    "amt_balance", "amt_credit_limit_actual", "amt_drawings_current", "amt_drawings_atm_current", "amt_payment_current",
    "amt_total_receivable", "cnt_drawings_current", "sk_dpd", "sk_dpd_def",
)


def pos_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_cash_balance")


def valid_card_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest delivery of every (sk_id_prev, months_balance); only ``columns`` besides the keys, if given."""
    rows = read_table(spark, data_dir, "credit_card_balance")
    if columns is not None:
        rows = rows.select(*dict.fromkeys([*CARD_KEY, KEY, "loaded_at", *columns]))
    return latest_per_key(rows, CARD_KEY, ["loaded_at"])


def pos_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans and distinct statuses (null as a class) per applicant."""
    return pos_rows(spark, data_dir).groupBy(KEY).agg(
        F.count_distinct("sk_id_prev").alias("pos_n_loans"), distinct_with_null("name_contract_status", "pos_n_status")
    )


POS_DISTINCT_COUNTS_SQL = """
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS pos_n_loans,
       count(DISTINCT name_contract_status) + max((name_contract_status IS NULL)::INT) AS pos_n_status
FROM pos_cash_balance GROUP BY 1
"""

_VALID_CARD = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sk_id_prev, months_balance ORDER BY loaded_at DESC) AS rn
                  FROM credit_card_balance) WHERE rn = 1)"""


def card_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct card loans and statuses (null as a class) among valid rows, per applicant."""
    return valid_card_rows(spark, data_dir, ["name_contract_status"]).groupBy(KEY).agg(
        F.count_distinct("sk_id_prev").alias("card_n_loans"), distinct_with_null("name_contract_status", "card_n_status")
    )


CARD_DISTINCT_COUNTS_SQL = f"""
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS card_n_loans,
       count(DISTINCT name_contract_status) + max((name_contract_status IS NULL)::INT) AS card_n_status
FROM {_VALID_CARD} GROUP BY 1
"""


def pos_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct monthly rows and the mean of each numeric balance column, per applicant.

    The distinct step hashes whole rows, so one applicant's rows spread over all tasks;
    the mean is then combined from per-task partial sums.
    """
    rows = distinct_rows(pos_rows(spark, data_dir))
    return rows.groupBy(KEY).agg(F.count("*").alias("pos_months"), *group_mean(POS_MEAN_COLUMNS, prefix="pos_"))


POS_MONTHLY_MEANS_SQL = f"""
SELECT sk_id_curr, count(*) AS pos_months, {", ".join(f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS pos_mean_{c}" for c in POS_MEAN_COLUMNS)}
FROM (SELECT DISTINCT * FROM pos_cash_balance) GROUP BY 1
"""


def card_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid loan-months and the mean of balance, drawing, payment and delay columns, per applicant."""
    rows = valid_card_rows(spark, data_dir, CARD_MEAN_COLUMNS)
    return rows.groupBy(KEY).agg(F.count("*").alias("card_months"), *group_mean(CARD_MEAN_COLUMNS, prefix="card_"))


CARD_MONTHLY_MEANS_SQL = f"""
SELECT sk_id_curr, count(*) AS card_months, {", ".join(f"avg(CAST({c} AS DOUBLE)) AS card_mean_{c}" for c in CARD_MEAN_COLUMNS)}
FROM {_VALID_CARD} GROUP BY 1
"""


def pos_loan_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months past due with and without tolerance and the worst delay, per loan."""
    rows = distinct_rows(pos_rows(spark, data_dir))
    return rows.groupBy("sk_id_prev").agg(
        F.count(F.when(F.col("sk_dpd") > 0, 1)).alias("months_dpd"),
        F.count(F.when(F.col("sk_dpd_def") > 0, 1)).alias("months_dpd_def"),
        F.max("sk_dpd").cast("bigint").alias("max_dpd"),
    )


POS_LOAN_DELINQUENCY_SQL = """
SELECT sk_id_prev, count(*) FILTER (WHERE sk_dpd > 0) AS months_dpd, count(*) FILTER (WHERE sk_dpd_def > 0) AS months_dpd_def,
       max(sk_dpd) AS max_dpd
FROM (SELECT DISTINCT * FROM pos_cash_balance) GROUP BY 1
"""


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum of balance over credit limit across valid loan-months."""
    rows = valid_card_rows(spark, data_dir, ["amt_balance", "amt_credit_limit_actual"]).withColumn("_u", ratio("amt_balance", "amt_credit_limit_actual"))
    return rows.groupBy(KEY).agg(F.avg("_u").alias("mean_utilization"), F.max("_u").alias("max_utilization"))


CARD_UTILIZATION_SQL = f"""
WITH v AS (SELECT sk_id_curr, amt_balance / nullif(amt_credit_limit_actual, 0) AS u FROM {_VALID_CARD})
SELECT sk_id_curr, avg(u) AS mean_utilization, max(u) AS max_utilization FROM v GROUP BY 1
"""


def approx_distinct_loans(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct loans and statuses per applicant (HyperLogLog++, mergeable partials)."""
    return pos_rows(spark, data_dir).groupBy(KEY).agg(
        F.approx_count_distinct("sk_id_prev", rsd).cast("bigint").alias("approx_loans"),
        F.approx_count_distinct("name_contract_status", rsd).cast("bigint").alias("approx_status"),
    )


def card_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, the share of valid card months paid at or above the minimum instalment, and the mean
    payment over receivable. Months where a needed amount is missing (or the receivable is 0) are left out."""
    paid, least = F.col("amt_payment_total_current"), F.col("amt_inst_min_regularity")
    rows = valid_card_rows(spark, data_dir, ["amt_payment_total_current", "amt_inst_min_regularity", "amt_total_receivable"])
    return rows.groupBy(KEY).agg(
        F.avg((paid >= least).cast("double")).alias("share_min_paid"),
        F.avg(ratio("amt_payment_total_current", "amt_total_receivable")).alias("mean_payment_ratio"),
    )


CARD_PAYMENT_BEHAVIOUR_SQL = f"""
SELECT sk_id_curr, avg(CAST(amt_payment_total_current >= amt_inst_min_regularity AS INTEGER)) AS share_min_paid,
       avg(amt_payment_total_current / nullif(amt_total_receivable, 0)) AS mean_payment_ratio
FROM {_VALID_CARD} WHERE sk_id_curr IS NOT NULL GROUP BY 1
"""


def loan_delinquency_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans ever 30 days past due, by the loan's first month and its age.

    Each loan is reduced to its months and its first bad month (a few hundred at most), so the
    curves are running sums over a table of vintages and ages.
    """
    pos = pos_rows(spark, data_dir).select(F.lit("pos").alias("source"), "sk_id_prev", "months_balance", "sk_dpd")
    card = valid_card_rows(spark, data_dir, ["sk_dpd"]).select(F.lit("card").alias("source"), "sk_id_prev", "months_balance", "sk_dpd")
    loans = pos.union(card).groupBy("source", "sk_id_prev").agg(
        F.min("months_balance").alias("vintage"),
        F.min(F.when(F.col("sk_dpd") >= 30, F.col("months_balance"))).alias("bad"),
        F.collect_set("months_balance").alias("months"),
    )
    seen = loans.select("source", "vintage", F.explode("months").alias("month"), (F.col("month") == F.col("bad")).alias("turns"))
    by_age = seen.groupBy("source", "vintage", (F.col("month") - F.col("vintage")).alias("age")).agg(F.count(F.when(F.col("turns"), 1)).alias("_bad"))
    sizes = loans.groupBy("source", "vintage").agg(F.count("*").alias("n_loans"))
    upto = Window.partitionBy("source", "vintage").orderBy("age")
    return by_age.withColumn("n_ever_30", F.sum("_bad").over(upto)).join(sizes, ["source", "vintage"]).select(
        "source", "vintage", "age", "n_loans", "n_ever_30", (F.col("n_ever_30") / F.col("n_loans")).alias("share_ever_30")
    )


LOAN_DELINQUENCY_VINTAGES_SQL = f"""
WITH r AS (SELECT 'pos' AS source, sk_id_prev, months_balance AS m, sk_dpd FROM pos_cash_balance
           UNION ALL SELECT 'card', sk_id_prev, months_balance, sk_dpd FROM {_VALID_CARD}),
l AS (SELECT source, sk_id_prev, min(m) AS vintage, min(m) FILTER (WHERE sk_dpd >= 30) AS bad FROM r GROUP BY ALL),
a AS (SELECT DISTINCT source, vintage, m - vintage AS age FROM r JOIN l USING (source, sk_id_prev))
SELECT source, vintage, age, count(*) AS n_loans, count(*) FILTER (WHERE bad - vintage <= age) AS n_ever_30,
       count(*) FILTER (WHERE bad - vintage <= age) / count(*) AS share_ever_30
FROM a JOIN l USING (source, vintage) GROUP BY ALL
"""


def _stage(days_past_due: Column) -> Column:
    stage = F.lit("0")
    for least, name in ((1, "1-29"), (30, "30-59"), (60, "60-89"), (90, "90+")):
        stage = F.when(days_past_due >= least, name).otherwise(stage)
    return stage


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often loans move from one stage of delay to another from one month to the next."""
    pos = pos_rows(spark, data_dir).select(F.lit("pos").alias("source"), *CARD_KEY, "sk_dpd")
    card = valid_card_rows(spark, data_dir, ["sk_dpd"]).select(F.lit("card").alias("source"), *CARD_KEY, "sk_dpd")
    months = pos.union(card).groupBy("source", *CARD_KEY).agg(_stage(F.max("sk_dpd")).alias("from_stage"))
    loan = Window.partitionBy("source", "sk_id_prev").orderBy("months_balance")  # a few hundred months at most
    follows = F.lead("months_balance").over(loan) == F.col("months_balance") + 1
    moves = months.withColumn("to_stage", F.when(follows, F.lead("from_stage").over(loan))).where("to_stage IS NOT NULL")
    counts = moves.groupBy("source", "from_stage", "to_stage").agg(F.count("*").alias("n_moves"))
    return counts.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("source", "from_stage")))


DELINQUENCY_ROLL_RATES_SQL = f"""
WITH r AS (SELECT 'pos' AS source, sk_id_prev, months_balance AS m, sk_dpd FROM pos_cash_balance
           UNION ALL SELECT 'card', sk_id_prev, months_balance, sk_dpd FROM {_VALID_CARD}),
s AS (SELECT source, sk_id_prev, m, CASE WHEN max(sk_dpd) >= 90 THEN '90+' WHEN max(sk_dpd) >= 60 THEN '60-89' WHEN max(sk_dpd) >= 30 THEN '30-59'
             WHEN max(sk_dpd) >= 1 THEN '1-29' ELSE '0' END AS stage FROM r GROUP BY ALL)
SELECT a.source, a.stage AS from_stage, b.stage AS to_stage, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.source, a.stage) AS share
FROM s a JOIN s b ON a.source = b.source AND a.sk_id_prev = b.sk_id_prev AND b.m = a.m + 1
GROUP BY a.source, a.stage, b.stage
"""


def delivery_running_profile(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Running row count, distinct loans and quantiles of open instalments, month by month of delivery.

    Every month's rows are reduced once to a stored summary of a few kilobytes; the running figures come
    from the summaries alone. ``store`` keeps them between runs (a fresh folder when not given).
    """
    store = store or fresh_dir(spark, "delivery_profile")
    summarise_deliveries(pos_rows(spark, data_dir), store, "loaded_at", "sk_id_prev", "cnt_instalment_future")
    return running_figures(spark, store).select(
        "load_month", "n_rows", F.col("n_ids").alias("approx_loans"), F.col("median").alias("approx_median_future"), F.col("p90").alias("approx_p90_future")
    )
