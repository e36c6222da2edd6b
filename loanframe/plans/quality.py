"""Ingest, validation reports, keyed merges and the score delivery file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanframe.functions.exprs import ratio, row_mean, trimmed
from loanframe.operators.aggregate import distinct_rows
from loanframe.plans.balances import card_utilization, pos_monthly_means
from loanframe.plans.bureau import bureau_rows, is_active
from loanframe.plans.previous import prev_app_status_shares
from loanframe.session import fresh_dir
from loanframe.sources.sinks import format_score, read_keyed, upsert_latest, write_scores
from loanframe.sources.tables import DETAIL_TABLES, KEY, applicants, nan_to_null, read_table, table_path

# Columns the validated applicant table carries, with their declared types.
APPLICANT_SCHEMA = T.StructType(
    [
        T.StructField("sk_id_curr", T.LongType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("amt_income_total", T.DoubleType()),
        T.StructField("amt_credit", T.DoubleType()),
        T.StructField("amt_annuity", T.DoubleType()),
        T.StructField("amt_goods_price", T.DoubleType()),
        T.StructField("days_employed", T.LongType()),
        T.StructField("organization_type", T.StringType()),
        T.StructField("amt_req_credit_bureau_year", T.DoubleType()),
    ]
)
INGEST_COLUMNS = ("sk_id_curr", "is_train", "target", "amt_income_total", "amt_credit", "amt_annuity",
                  "amt_goods_price", "days_employed", "organization_type", "amt_req_credit_bureau_year")


def ingest_applicants(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Read both applicant tables with the declared schema, validate keys, write by is_train."""
    test_schema = T.StructType([f for f in APPLICANT_SCHEMA.fields if f.name != "target"])
    train = spark.read.schema(APPLICANT_SCHEMA).parquet(table_path(data_dir, "application_train"))
    test = spark.read.schema(test_schema).parquet(table_path(data_dir, "application_test"))
    both = train.withColumn("is_train", F.lit(True)).unionByName(
        test.withColumn("is_train", F.lit(False)), allowMissingColumns=True
    )
    both = nan_to_null(both).withColumn("organization_type", trimmed("organization_type"))
    repeated = both.groupBy(KEY).agg(F.count("*").alias("n")).where("n > 1").limit(1).collect()
    if repeated:
        raise ValueError(f"applicant key {repeated[0][KEY]} occurs more than once across the applicant tables")
    both.select(*INGEST_COLUMNS).write.mode("errorifexists").partitionBy("is_train").parquet(out_dir)
    return out_dir


def applicant_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated applicant table (train and test, with a train flag)."""
    path = ingest_applicants(spark, data_dir, fresh_dir(spark, "applicant_ingest"))
    stored = spark.read.parquet(path)
    return stored.withColumn("is_train", F.col("is_train").cast("boolean")).select(*INGEST_COLUMNS)


APPLICANT_INGEST_SQL = """
SELECT sk_id_curr, true AS is_train, target, amt_income_total, amt_credit, amt_annuity, amt_goods_price, days_employed,
       trim(organization_type) AS organization_type,
       CASE WHEN isnan(amt_req_credit_bureau_year) THEN NULL ELSE amt_req_credit_bureau_year END AS amt_req_credit_bureau_year
FROM application_train
UNION ALL
SELECT sk_id_curr, false, NULL, amt_income_total, amt_credit, amt_annuity, amt_goods_price, days_employed,
       trim(organization_type), CASE WHEN isnan(amt_req_credit_bureau_year) THEN NULL ELSE amt_req_credit_bureau_year END
FROM application_test
"""


def applicant_detail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per applicant in each detail table (repeats collapsed), 0 when none."""
    people = applicants(spark, data_dir, []).select(KEY)
    n_bureau = bureau_rows(spark, data_dir, []).groupBy(KEY).agg(F.count("*").alias("n_bureau"))
    n_prev = read_table(spark, data_dir, "previous_application").groupBy(KEY).agg(F.count("*").alias("n_prev"))
    n_pos = distinct_rows(read_table(spark, data_dir, "pos_cash_balance")).groupBy(KEY).agg(F.count("*").alias("n_pos"))
    card = read_table(spark, data_dir, "credit_card_balance").select(KEY, "sk_id_prev", "months_balance").distinct()
    n_card = card.groupBy(KEY).agg(F.count("*").alias("n_card"))
    out = people
    for part in (n_bureau, n_prev, n_pos, n_card):
        out = out.join(part, KEY, "left")
    return out.select(KEY, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_bureau", "n_prev", "n_pos", "n_card")])


APPLICANT_DETAIL_COUNTS_SQL = """
WITH a AS (SELECT sk_id_curr FROM application_train UNION ALL SELECT sk_id_curr FROM application_test),
b AS (SELECT sk_id_curr, count(*) AS n FROM (SELECT DISTINCT * FROM bureau) GROUP BY 1),
p AS (SELECT sk_id_curr, count(*) AS n FROM previous_application GROUP BY 1),
s AS (SELECT sk_id_curr, count(*) AS n FROM (SELECT DISTINCT * FROM pos_cash_balance) GROUP BY 1),
c AS (SELECT sk_id_curr, count(*) AS n FROM (SELECT DISTINCT sk_id_curr, sk_id_prev, months_balance FROM credit_card_balance) GROUP BY 1)
SELECT a.sk_id_curr, coalesce(b.n, 0) AS n_bureau, coalesce(p.n, 0) AS n_prev, coalesce(s.n, 0) AS n_pos, coalesce(c.n, 0) AS n_card
FROM a LEFT JOIN b ON a.sk_id_curr = b.sk_id_curr LEFT JOIN p ON a.sk_id_curr = p.sk_id_curr
       LEFT JOIN s ON a.sk_id_curr = s.sk_id_curr LEFT JOIN c ON a.sk_id_curr = c.sk_id_curr
"""


def _rows_without_parent(rows: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """One row: how many ``rows`` have a ``key`` that no parent has.

    Rows are counted per key first, so a key with very many rows reaches the join as one row.
    """
    per_key = rows.groupBy(key).agg(F.count("*").alias("n"))
    return per_key.join(parents, key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detail table: all rows, and rows whose applicant or loan key has no parent row."""
    people = applicants(spark, data_dir, []).select(KEY)
    loans = read_table(spark, data_dir, "previous_application").select("sk_id_prev")
    counts = []
    for name in DETAIL_TABLES:
        rows = read_table(spark, data_dir, name)
        found = {"n_rows": rows.agg(F.count("*").alias("n")), "orphan_curr_rows": _rows_without_parent(rows, KEY, people)}
        if name in ("pos_cash_balance", "credit_card_balance"):
            found["orphan_prev_rows"] = _rows_without_parent(rows, "sk_id_prev", loans)
        counts += [n.select(F.lit(name).alias("table_name"), F.lit(c).alias("what"), "n") for c, n in found.items()]
    report = reduce(DataFrame.unionByName, counts).groupBy("table_name")
    return report.pivot("what", ["n_rows", "orphan_curr_rows", "orphan_prev_rows"]).agg(F.max("n"))


ORPHAN_KEY_REPORT_SQL = """
WITH a AS (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test),
p AS (SELECT DISTINCT sk_id_prev FROM previous_application)
SELECT 'bureau' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE sk_id_curr NOT IN (SELECT sk_id_curr FROM a)) AS orphan_curr_rows,
       CAST(NULL AS BIGINT) AS orphan_prev_rows FROM bureau
UNION ALL
SELECT 'previous_application', count(*), count(*) FILTER (WHERE sk_id_curr NOT IN (SELECT sk_id_curr FROM a)), NULL FROM previous_application
UNION ALL
SELECT 'pos_cash_balance', count(*), count(*) FILTER (WHERE sk_id_curr NOT IN (SELECT sk_id_curr FROM a)),
       count(*) FILTER (WHERE sk_id_prev NOT IN (SELECT sk_id_prev FROM p)) FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance', count(*), count(*) FILTER (WHERE sk_id_curr NOT IN (SELECT sk_id_curr FROM a)),
       count(*) FILTER (WHERE sk_id_prev NOT IN (SELECT sk_id_prev FROM p)) FROM credit_card_balance
"""

EXT_SOURCES = ("ext_source_1", "ext_source_2", "ext_source_3")


def fill_template(template: DataFrame, scores: DataFrame, key: str = KEY, score: str = "score") -> DataFrame:
    """Template rows with their score joined by key; the template's own value where none exists."""
    return template.join(scores.select(key, score), key, "left").select(
        key, F.coalesce(F.col(score), F.col("target")).alias("target")
    )


def submission_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the template with the mean external score of each test applicant and write the CSV.

    Returns the written file read back as text (8 decimals), key by key.
    """
    template = read_table(spark, data_dir, "submission_template")
    test = read_table(spark, data_dir, "application_test").select(KEY, row_mean(EXT_SOURCES).alias("score"))
    filled = fill_template(template, test).withColumn("target", format_score(F.col("target")))
    path = write_scores(filled, fresh_dir(spark, "submission"))
    return spark.read.schema("sk_id_curr bigint, target string").option("header", True).csv(path)


SUBMISSION_WRITE_SQL = """
WITH s AS (SELECT sk_id_curr, (coalesce(ext_source_1, 0) + coalesce(ext_source_2, 0) + coalesce(ext_source_3, 0))
                  / nullif((ext_source_1 IS NOT NULL)::INT + (ext_source_2 IS NOT NULL)::INT + (ext_source_3 IS NOT NULL)::INT, 0) AS score
           FROM application_test)
SELECT t.sk_id_curr, printf('%.8f', coalesce(s.score, t.target)) AS target FROM submission_template t LEFT JOIN s USING (sk_id_curr)
"""

CARD_COLUMNS = (
    "sk_id_prev", "months_balance", "sk_id_curr", "amt_balance", "amt_credit_limit_actual", "amt_drawings_atm_current",
    "amt_drawings_current", "amt_inst_min_regularity", "amt_payment_current", "amt_payment_total_current",
    "amt_receivable_principal", "amt_total_receivable", "cnt_drawings_atm_current", "cnt_drawings_current",
    "cnt_instalment_mature_cum", "name_contract_status", "sk_dpd", "sk_dpd_def", "loaded_at",
)


def card_balance_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge card deliveries into a table keyed by (loan, month) where the latest delivery wins.

    ``target`` is the keyed table (a fresh one under the work folder when not given). The
    merge keeps the largest ``loaded_at`` per key, so batches may arrive in any order and a
    repeated merge changes nothing.
    """
    target = target or fresh_dir(spark, "card_balance")
    rows = read_table(spark, data_dir, "credit_card_balance").select(*CARD_COLUMNS)
    upsert_latest(spark, rows, target, ["sk_id_prev", "months_balance"], ["loaded_at"])
    return read_keyed(spark, target).select(*CARD_COLUMNS)


CARD_BALANCE_UPSERT_SQL = f"""
SELECT {", ".join(CARD_COLUMNS)} FROM (SELECT *, row_number() OVER (PARTITION BY sk_id_prev, months_balance ORDER BY loaded_at DESC) AS rn
FROM credit_card_balance) WHERE rn = 1
"""


def credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: bureau counts and active debt, previous-application count and refusal
    share, mean point-of-sale delay, mean card utilization and debt-to-income."""
    people = applicants(spark, data_dir, ["amt_income_total"]).select(KEY, "amt_income_total")
    # Counts and active debt in one aggregate over the collapsed credits: one shuffle.
    active = is_active()
    n_active = F.count(F.when(active, F.lit(1)))
    bureau = bureau_rows(spark, data_dir, ["credit_active", "amt_credit_sum_debt"]).groupBy(KEY).agg(
        n_active.alias("num_active_cbs"),
        F.count("*").alias("num_credit_bureau_loans"),
        F.when(n_active > 0, F.coalesce(F.sum(F.when(active, F.col("amt_credit_sum_debt"))), F.lit(0.0)))
        .cast("double")
        .alias("active_sum_debt"),
    )
    parts = [
        bureau,
        prev_app_status_shares(spark, data_dir).select(KEY, "prev_count", "prev_share_refused"),
        pos_monthly_means(spark, data_dir).select(KEY, "pos_mean_sk_dpd"),
        card_utilization(spark, data_dir).select(KEY, "mean_utilization"),
    ]
    out = people
    for p in parts:
        out = out.join(p, KEY, "left")
    return out.select(
        KEY,
        F.coalesce("num_credit_bureau_loans", F.lit(0)).cast("bigint").alias("num_credit_bureau_loans"),
        F.coalesce("num_active_cbs", F.lit(0)).cast("bigint").alias("num_active_cbs"),
        "active_sum_debt",
        F.coalesce("prev_count", F.lit(0)).cast("bigint").alias("prev_count"),
        "prev_share_refused",
        "pos_mean_sk_dpd",
        "mean_utilization",
        ratio("active_sum_debt", "amt_income_total").alias("debt_to_income"),
    )


def applicant_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined credit profile, written as a table partitioned and sorted by applicant key.

    Adaptive execution sets the number of files by the size of the data.
    """
    path = fresh_dir(spark, "credit_profile")
    profile = credit_profile(spark, data_dir)
    profile.repartition(KEY).sortWithinPartitions(KEY).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


APPLICANT_CREDIT_PROFILE_SQL = """
WITH a AS (SELECT sk_id_curr, amt_income_total FROM application_train UNION ALL SELECT sk_id_curr, amt_income_total FROM application_test),
b AS (SELECT DISTINCT * FROM bureau),
bc AS (SELECT sk_id_curr, count(*) AS n, count(*) FILTER (WHERE lower(trim(credit_active)) = 'active') AS act,
              CASE WHEN count(*) FILTER (WHERE lower(trim(credit_active)) = 'active') > 0
                   THEN coalesce(sum(amt_credit_sum_debt) FILTER (WHERE lower(trim(credit_active)) = 'active'), 0) END AS debt
       FROM b GROUP BY 1),
p AS (SELECT sk_id_curr, count(*) AS pc, avg(CASE WHEN name_contract_status = 'Refused' THEN 1.0 ELSE 0.0 END) AS refused
      FROM previous_application GROUP BY 1),
s AS (SELECT sk_id_curr, avg(sk_dpd) AS dpd FROM (SELECT DISTINCT * FROM pos_cash_balance) GROUP BY 1),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sk_id_prev, months_balance ORDER BY loaded_at DESC) AS rn FROM credit_card_balance) WHERE rn = 1),
u AS (SELECT sk_id_curr, avg(amt_balance / nullif(amt_credit_limit_actual, 0)) AS util FROM v GROUP BY 1)
SELECT a.sk_id_curr, coalesce(bc.n, 0) AS num_credit_bureau_loans, coalesce(bc.act, 0) AS num_active_cbs,
       CAST(bc.debt AS DOUBLE) AS active_sum_debt, coalesce(p.pc, 0) AS prev_count, p.refused AS prev_share_refused,
       s.dpd AS pos_mean_sk_dpd, u.util AS mean_utilization, bc.debt / nullif(a.amt_income_total, 0) AS debt_to_income
FROM a LEFT JOIN bc ON a.sk_id_curr = bc.sk_id_curr LEFT JOIN p ON a.sk_id_curr = p.sk_id_curr
LEFT JOIN s ON a.sk_id_curr = s.sk_id_curr LEFT JOIN u ON a.sk_id_curr = u.sk_id_curr
"""
