"""Features from credits that other lenders report (the bureau table).

Re-delivered bureau rows are exact copies sharing ``sk_id_bureau``; each job collapses
them over only the columns it uses (see ``bureau_rows``). Statuses are matched after trimming and case folding. Every
per-applicant statistic is one hash aggregate with map-side partial results, which keeps
an applicant owning a large share of the rows from overloading one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.functions.exprs import BUREAU_STATUSES, canonical_status, folded, in_folded, ratio, recode, snake
from loanframe.operators.aggregate import count_where, distinct_rows, latest_of, sum_or_zero
from loanframe.operators.attach import attach_count
from loanframe.session import fresh_dir
from loanframe.sources.tables import KEY, applicants, read_table



def is_active():
    """Status reads 'active' after trimming and case folding."""
    return folded("credit_active") == F.lit("active")


def is_bad():
    """Status reads 'bad debt' or 'sold' after trimming and case folding."""
    return in_folded("credit_active", ("bad debt", "sold"))


def bureau_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Bureau credits with re-deliveries collapsed (one row per sk_id_bureau).

    Copies are whole-row identical, so the collapse groups on the credit id, the applicant
    key and the ``columns`` a job needs (all columns when not given). The scan reads only
    those columns, and grouping on them stays a hash aggregate; keeping one row per id
    with ``first`` over text columns would be planned as a sort-based aggregate.
    """
    rows = read_table(spark, data_dir, "bureau")
    if columns is not None:
        rows = rows.select("sk_id_bureau", KEY, *[c for c in columns if c not in ("sk_id_bureau", KEY)])
    return rows.distinct()


def active_sums(bureau: DataFrame, collapse: bool = False) -> DataFrame:
    """Per applicant with an active credit: count, sums of credit/annuity/debt, mean limit.

    With ``collapse`` the rows are raw deliveries: copies are identical, so the status
    filter runs first and only active credits are shuffled to collapse their copies.
    """
    active = bureau.where(is_active())
    if collapse:
        active = distinct_rows(active, "sk_id_bureau")
    return (
        active
        .groupBy(KEY)
        .agg(
            F.count("*").alias("active_count"),
            sum_or_zero("amt_credit_sum", "active_sum_credit"),
            sum_or_zero("amt_annuity", "active_sum_annuity"),
            sum_or_zero("amt_credit_sum_debt", "active_sum_debt"),
            F.avg("amt_credit_sum_limit").alias("active_mean_limit"),
        )
    )


def bureau_active_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over credits reported as active, per applicant (orphan keys included)."""
    return active_sums(read_table(spark, data_dir, "bureau"), collapse=True)


_BUREAU_DISTINCT = "(SELECT DISTINCT * FROM bureau)"
BUREAU_ACTIVE_SUMS_SQL = f"""
SELECT sk_id_curr, count(*) AS active_count,
       CAST(coalesce(sum(amt_credit_sum), 0) AS DOUBLE) AS active_sum_credit,
       CAST(coalesce(sum(amt_annuity), 0) AS DOUBLE) AS active_sum_annuity,
       CAST(coalesce(sum(amt_credit_sum_debt), 0) AS DOUBLE) AS active_sum_debt,
       avg(amt_credit_sum_limit) AS active_mean_limit
FROM {_BUREAU_DISTINCT} WHERE lower(trim(credit_active)) = 'active'
GROUP BY sk_id_curr
"""


def active_credit_income_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active credit, debt and mean limit over income, driven by the bureau aggregate."""
    sums = active_sums(read_table(spark, data_dir, "bureau"), collapse=True)
    income = applicants(spark, data_dir, ["amt_income_total"]).select(KEY, "amt_income_total")
    joined = sums.join(income, KEY, "left")
    return joined.select(
        KEY,
        ratio("active_sum_credit", "amt_income_total").alias("credit_to_income"),
        ratio("active_sum_debt", "amt_income_total").alias("debt_to_income"),
        ratio("active_mean_limit", "amt_income_total").alias("limit_to_income"),
    )


ACTIVE_CREDIT_INCOME_RATIOS_SQL = f"""
WITH s AS (SELECT sk_id_curr, coalesce(sum(amt_credit_sum), 0) AS s, coalesce(sum(amt_credit_sum_debt), 0) AS d,
                  avg(amt_credit_sum_limit) AS l
           FROM {_BUREAU_DISTINCT} WHERE lower(trim(credit_active)) = 'active' GROUP BY sk_id_curr),
i AS (SELECT sk_id_curr, amt_income_total FROM application_train UNION ALL SELECT sk_id_curr, amt_income_total FROM application_test)
SELECT sk_id_curr, CAST(s AS DOUBLE) / nullif(amt_income_total, 0) AS credit_to_income,
       CAST(d AS DOUBLE) / nullif(amt_income_total, 0) AS debt_to_income, l / nullif(amt_income_total, 0) AS limit_to_income
FROM s LEFT JOIN i USING (sk_id_curr)
"""


def bureau_overdue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits with an overdue amount above zero, per applicant present in bureau."""
    rows = bureau_rows(spark, data_dir, ["amt_credit_sum_overdue"])
    return rows.groupBy(KEY).agg(count_where(F.col("amt_credit_sum_overdue") > 0, "has_over_due"))


BUREAU_OVERDUE_COUNT_SQL = f"""
SELECT sk_id_curr, count(*) FILTER (WHERE amt_credit_sum_overdue > 0) AS has_over_due FROM {_BUREAU_DISTINCT} GROUP BY 1
"""


def bureau_bad_credit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits in bad debt or sold status, per applicant present in bureau."""
    return bureau_rows(spark, data_dir, ["credit_active"]).groupBy(KEY).agg(count_where(is_bad(), "bad_past_credit"))


BUREAU_BAD_CREDIT_COUNT_SQL = f"""
SELECT sk_id_curr, count(*) FILTER (WHERE lower(trim(credit_active)) IN ('bad debt', 'sold')) AS bad_past_credit
FROM {_BUREAU_DISTINCT} GROUP BY 1
"""


def ever_bad_credit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for applicants with any bad-debt or sold credit, else 0."""
    bad = read_table(spark, data_dir, "bureau").where(is_bad()).select(KEY).distinct().withColumn("ever_bad", F.lit(1))
    people = applicants(spark, data_dir, []).select(KEY)
    return people.join(bad, KEY, "left").select(KEY, F.coalesce("ever_bad", F.lit(0)).cast("int").alias("ever_bad"))


EVER_BAD_CREDIT_FLAG_SQL = """
WITH a AS (SELECT sk_id_curr FROM application_train UNION ALL SELECT sk_id_curr FROM application_test),
b AS (SELECT DISTINCT sk_id_curr FROM bureau WHERE lower(trim(credit_active)) IN ('bad debt', 'sold'))
SELECT a.sk_id_curr, CAST(CASE WHEN b.sk_id_curr IS NULL THEN 0 ELSE 1 END AS INTEGER) AS ever_bad
FROM a LEFT JOIN b ON a.sk_id_curr = b.sk_id_curr
"""


def bureau_status_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct folded statuses per applicant, missing status counted once."""
    b = read_table(spark, data_dir, "bureau")
    s = folded("credit_active")
    return b.groupBy(KEY).agg((F.count_distinct(s) + F.max(s.isNull().cast("int"))).cast("bigint").alias("n_status"))


BUREAU_STATUS_DIVERSITY_SQL = """
SELECT sk_id_curr, count(DISTINCT lower(trim(credit_active))) + max((credit_active IS NULL)::INT) AS n_status
FROM bureau GROUP BY 1
"""


def bureau_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of the most recently opened credit (largest days_credit, then sk_id_bureau)."""
    b = read_table(spark, data_dir, "bureau")
    latest = b.groupBy(KEY).agg(
        latest_of(["days_credit", "sk_id_bureau"], {"status": "credit_active", "days": "days_credit"}, "l")
    )
    return latest.select(
        KEY, canonical_status("l.status").alias("latest_status"), F.col("l.days").cast("bigint").alias("latest_days_credit")
    )


_CANON = " ".join(f"WHEN lower(trim(s)) = '{v.lower()}' THEN '{v}'" for v in BUREAU_STATUSES)
BUREAU_LATEST_STATUS_SQL = f"""
WITH r AS (SELECT sk_id_curr, credit_active AS s, days_credit AS d,
                  row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_credit DESC, sk_id_bureau DESC) AS rn
           FROM bureau)
SELECT sk_id_curr, CASE {_CANON} ELSE s END AS latest_status, d AS latest_days_credit FROM r WHERE rn = 1
"""


def credit_counts(bureau: DataFrame) -> DataFrame:
    return bureau.groupBy(KEY).agg(
        count_where(is_active(), "num_active_cbs"), F.count("*").alias("num_credit_bureau_loans")
    )


def bureau_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and all bureau credits attached to every applicant, 0 when none."""
    counts = credit_counts(bureau_rows(spark, data_dir, ["credit_active"]))
    people = applicants(spark, data_dir, []).select(KEY)
    return people.join(counts, KEY, "left").select(
        KEY,
        F.coalesce("num_active_cbs", F.lit(0)).cast("bigint").alias("num_active_cbs"),
        F.coalesce("num_credit_bureau_loans", F.lit(0)).cast("bigint").alias("num_credit_bureau_loans"),
    )


BUREAU_CREDIT_COUNTS_SQL = f"""
WITH a AS (SELECT sk_id_curr FROM application_train UNION ALL SELECT sk_id_curr FROM application_test),
c AS (SELECT sk_id_curr, count(*) FILTER (WHERE lower(trim(credit_active)) = 'active') AS act, count(*) AS n
      FROM {_BUREAU_DISTINCT} GROUP BY 1)
SELECT a.sk_id_curr, coalesce(act, 0) AS num_active_cbs, coalesce(n, 0) AS num_credit_bureau_loans
FROM a LEFT JOIN c ON a.sk_id_curr = c.sk_id_curr
"""


def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit count and the share of each of the five canonical statuses."""
    b = bureau_rows(spark, data_dir, ["credit_active"])
    key = folded("credit_active")
    shares = [
        F.avg(F.coalesce((key == F.lit(s.lower())).cast("double"), F.lit(0.0))).alias(f"bureau_share_{snake(s)}")
        for s in BUREAU_STATUSES
    ]
    return b.groupBy(KEY).agg(F.count("*").alias("bureau_count"), *shares)


BUREAU_STATUS_SHARES_SQL = f"""
SELECT sk_id_curr, count(*) AS bureau_count,
  {", ".join(f"avg(CASE WHEN lower(trim(credit_active)) = '{s.lower()}' THEN 1.0 ELSE 0.0 END) AS bureau_share_{snake(s)}" for s in BUREAU_STATUSES)}
FROM {_BUREAU_DISTINCT} GROUP BY 1
"""


def credit_count_on_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct credit with the number of credits its applicant has.

    The per-applicant count is joined back rather than computed by a window, so the rows
    of a very large applicant are not gathered into one task.
    """
    b = bureau_rows(spark, data_dir, [])
    counts = b.groupBy(KEY).agg(F.count("*").alias("applicant_credit_count"))
    return attach_count(b, KEY, counts, "applicant_credit_count").select("sk_id_bureau", KEY, "applicant_credit_count")


CREDIT_COUNT_ON_DETAIL_SQL = """
WITH b AS (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau)
SELECT sk_id_bureau, sk_id_curr, count(*) OVER (PARTITION BY sk_id_curr) AS applicant_credit_count FROM b
"""


# Ordinal codes of the canonical bureau statuses.
STATUS_CODES = {"Closed": 0, "Active": 1, "Sold": 2, "Bad debt": 3, "UNK": 4}


def credit_active_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status recoded to its ordinal; any status outside the five fails the job."""
    b = bureau_rows(spark, data_dir, ["credit_active"])
    return b.select("sk_id_bureau", recode("credit_active", STATUS_CODES, on_unknown="error").alias("credit_active_code"))


CREDIT_ACTIVE_ORDINAL_SQL = f"""
SELECT sk_id_bureau, CAST(CASE WHEN credit_active IS NULL THEN NULL
  {" ".join(f"WHEN lower(trim(credit_active)) = '{k.lower()}' THEN {v}" for k, v in STATUS_CODES.items())}
  ELSE error('unknown status') END AS INTEGER) AS credit_active_code
FROM {_BUREAU_DISTINCT}
"""


@dataclass
class CleanBureau:
    clean_path: str
    quarantine_path: str
    orphan_rows: int
    quarantined_rows: int


def clean_bureau(spark: SparkSession, data_dir: str, out_dir: str) -> CleanBureau:
    """Collapse re-deliveries, write canonical statuses; unknown statuses go to quarantine.

    The distinct rows are checkpointed once so the clean table, the quarantine table and
    the two counts read the same materialised rows.
    """
    raw = read_table(spark, data_dir, "bureau")
    rows = distinct_rows(raw).withColumn("_canon", canonical_status("credit_active", keep_other=False))
    rows = rows.checkpoint()
    known = F.col("credit_active").isNull() | F.col("_canon").isNotNull()
    clean = rows.where(known).withColumn("credit_active", F.col("_canon")).drop("_canon").select(*raw.columns)
    quarantine = rows.where(~known).withColumnRenamed("credit_active", "raw_credit_active").drop("_canon")
    clean.write.mode("errorifexists").parquet(f"{out_dir}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    people = applicants(spark, data_dir, []).select(KEY)
    orphans = clean.join(people, KEY, "left_anti").count()
    spark.createDataFrame([(orphans,)], "orphan_rows long").write.mode("errorifexists").parquet(f"{out_dir}/orphans")
    return CleanBureau(f"{out_dir}/clean", f"{out_dir}/quarantine", orphans, quarantine.count())


BUREAU_CLEAN_COLUMNS = (
    "sk_id_bureau", "sk_id_curr", "credit_active", "credit_currency", "days_credit", "credit_day_overdue",
    "days_credit_enddate", "days_enddate_fact", "amt_credit_max_overdue", "cnt_credit_prolong", "amt_credit_sum",
    "amt_credit_sum_debt", "amt_credit_sum_limit", "amt_credit_sum_overdue", "credit_type", "days_credit_update",
    "amt_annuity",
)


def bureau_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bureau table (written under the work folder), one row per distinct credit."""
    result = clean_bureau(spark, data_dir, fresh_dir(spark, "bureau_clean"))
    return spark.read.parquet(result.clean_path).select(*BUREAU_CLEAN_COLUMNS)


BUREAU_CLEAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM bureau),
c AS (SELECT *, CASE {" ".join(f"WHEN lower(trim(credit_active)) = '{v.lower()}' THEN '{v}'" for v in BUREAU_STATUSES)} END AS canon FROM d)
SELECT {", ".join("canon AS credit_active" if c == "credit_active" else c for c in BUREAU_CLEAN_COLUMNS)}
FROM c WHERE credit_active IS NULL OR canon IS NOT NULL
"""


def bureau_credit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, mean and smallest number of days between credit openings, and the share of credits
    still active past their end date.

    The mean gap follows from the first and last opening. The smallest one needs only the
    distinct days, of which an applicant has a few thousand at most whatever the number of credits.
    """
    rows = bureau_rows(spark, data_dir, ["days_credit", "days_credit_enddate", "credit_active"])
    late = is_active() & (F.col("days_credit_enddate") < 0)
    each = rows.groupBy(KEY).agg(
        F.count("days_credit").alias("n"), F.min("days_credit").alias("a"), F.max("days_credit").alias("b"),
        F.array_sort(F.collect_set("days_credit")).alias("days"), F.avg(F.coalesce(late, F.lit(False)).cast("double")).alias("share_open_past_end"),
    )
    gaps = F.zip_with(F.slice("days", 2, F.size("days")), F.slice("days", 1, F.size("days") - 1), lambda later, day: later - day)
    least = F.when(F.col("n") > F.size("days"), F.lit(0)).when(F.col("n") > 1, F.array_min(gaps))
    mean = F.when(F.col("n") > 1, (F.col("b") - F.col("a")) / (F.col("n") - 1))
    return each.select(KEY, mean.alias("mean_gap_days"), least.cast("bigint").alias("min_gap_days"), "share_open_past_end")


BUREAU_CREDIT_TIMELINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM bureau),
g AS (SELECT *, days_credit - lag(days_credit) OVER (PARTITION BY sk_id_curr ORDER BY days_credit) AS gap FROM d)
SELECT sk_id_curr, avg(gap) AS mean_gap_days, min(gap) AS min_gap_days,
       avg(CASE WHEN lower(trim(credit_active)) = 'active' AND days_credit_enddate < 0 THEN 1.0 ELSE 0.0 END) AS share_open_past_end
FROM g GROUP BY 1
"""
