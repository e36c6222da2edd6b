"""Category encoders fitted on training applicants and applied to train and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.functions.exprs import folded
from loanframe.operators.encode import FirstSeenIndex, FrequencyEncode, SortedIndex, TargetEncode, ValueEncode
from loanframe.operators.ranking import top_k
from loanframe.operators.splits import contiguous_folds
from loanframe.sources.tables import KEY, LABEL, applicants, read_table


def _train(spark, data_dir):
    return read_table(spark, data_dir, "application_train")


def organization_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization type replaced by its share of training applicants (text exactly as stored)."""
    enc = FrequencyEncode.fit(_train(spark, data_dir), "organization_type", "org_frequency")
    return enc.apply(applicants(spark, data_dir, ["organization_type"])).select(KEY, "org_frequency")


ORGANIZATION_FREQUENCY_ENCODE_SQL = """
WITH f AS (SELECT organization_type, count(*) / (SELECT count(*) FROM application_train) AS org_frequency
           FROM application_train WHERE organization_type IS NOT NULL GROUP BY 1),
a AS (SELECT sk_id_curr, organization_type FROM application_train UNION ALL SELECT sk_id_curr, organization_type FROM application_test)
SELECT sk_id_curr, org_frequency FROM a LEFT JOIN f USING (organization_type)
"""


def occupation_sorted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation codes by sorted text with missing as the class 'nan'; unseen test values -1."""
    enc = SortedIndex.fit(_train(spark, data_dir), "occupation_type", "occupation_code")
    return enc.apply(applicants(spark, data_dir, ["occupation_type"])).select(KEY, "occupation_code")


OCCUPATION_SORTED_CODES_SQL = """
WITH c AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT coalesce(occupation_type, 'nan') AS v FROM application_train)),
a AS (SELECT sk_id_curr, coalesce(occupation_type, 'nan') AS v FROM application_train
      UNION ALL SELECT sk_id_curr, coalesce(occupation_type, 'nan') FROM application_test)
SELECT sk_id_curr, coalesce(code, -1) AS occupation_code FROM a LEFT JOIN c USING (v)
"""


def organization_first_seen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization codes in order of first appearance by applicant key; null and unseen -1."""
    enc = FirstSeenIndex.fit(_train(spark, data_dir), "organization_type", KEY, "org_code")
    return enc.apply(applicants(spark, data_dir, ["organization_type"])).select(KEY, "org_code")


ORGANIZATION_FIRST_SEEN_CODES_SQL = """
WITH f AS (SELECT organization_type, min(sk_id_curr) AS first_key FROM application_train
           WHERE organization_type IS NOT NULL GROUP BY 1),
c AS (SELECT organization_type, CAST(row_number() OVER (ORDER BY first_key) - 1 AS INTEGER) AS code FROM f),
a AS (SELECT sk_id_curr, organization_type FROM application_train UNION ALL SELECT sk_id_curr, organization_type FROM application_test)
SELECT sk_id_curr, coalesce(code, -1) AS org_code FROM a LEFT JOIN c USING (organization_type)
"""


def occupation_income_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training income of applicants with the same occupation."""
    enc = ValueEncode.fit(_train(spark, data_dir), "occupation_type", "amt_income_total", "occupation_mean_income")
    return enc.apply(applicants(spark, data_dir, ["occupation_type"])).select(KEY, "occupation_mean_income")


OCCUPATION_INCOME_ENCODE_SQL = """
WITH m AS (SELECT occupation_type, avg(amt_income_total) AS occupation_mean_income FROM application_train
           WHERE occupation_type IS NOT NULL GROUP BY 1),
a AS (SELECT sk_id_curr, occupation_type FROM application_train UNION ALL SELECT sk_id_curr, occupation_type FROM application_test)
SELECT sk_id_curr, occupation_mean_income FROM a LEFT JOIN m USING (occupation_type)
"""


def _org_folded() -> F.Column:
    return folded("organization_type")


def top_organizations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k organization types (trimmed, lower-cased) with most applicants; ties by name."""
    people = applicants(spark, data_dir, ["organization_type"]).select(_org_folded().alias("organization_type"))
    counts = people.where(F.col("organization_type").isNotNull()).groupBy("organization_type").agg(
        F.count("*").alias("n_applicants")
    )
    return top_k(counts, [F.col("n_applicants").desc(), F.col("organization_type").asc()], k)


def top_organization_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked ten most frequent organization types over both applicant tables."""
    from pyspark.sql import Window

    top = top_organizations(spark, data_dir, 10)
    # At most ten rows reach this window.
    w = Window.orderBy(F.col("n_applicants").desc(), F.col("organization_type").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "organization_type", "n_applicants")


TOP_ORGANIZATION_TYPES_SQL = """
WITH a AS (SELECT organization_type FROM application_train UNION ALL SELECT organization_type FROM application_test),
c AS (SELECT lower(trim(organization_type)) AS organization_type, count(*) AS n_applicants FROM a
      WHERE organization_type IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_applicants DESC, organization_type) AS INTEGER) AS rank, organization_type, n_applicants
FROM c ORDER BY n_applicants DESC, organization_type LIMIT 10
"""


def applicants_in_top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants of either table whose organization type is among the ten most frequent."""
    top = top_organizations(spark, data_dir, 10).select("organization_type")
    people = applicants(spark, data_dir, ["organization_type"]).select(
        KEY, _org_folded().alias("organization_type"), "is_train"
    )
    return people.join(F.broadcast(top), "organization_type", "left_semi").select(KEY, "organization_type", "is_train")


APPLICANTS_IN_TOP_ORGANIZATIONS_SQL = """
WITH a AS (SELECT sk_id_curr, lower(trim(organization_type)) AS organization_type, true AS is_train FROM application_train
           UNION ALL SELECT sk_id_curr, lower(trim(organization_type)), false FROM application_test),
t AS (SELECT organization_type FROM a WHERE organization_type IS NOT NULL GROUP BY 1
      ORDER BY count(*) DESC, organization_type LIMIT 10)
SELECT sk_id_curr, organization_type, is_train FROM a WHERE organization_type IN (SELECT organization_type FROM t)
"""


NOMINAL = (
    "name_contract_type", "code_gender", "flag_own_car", "flag_own_realty", "name_type_suite", "name_income_type", "name_education_type",
    "name_family_status", "name_housing_type", "occupation_type", "weekday_appr_process_start", "organization_type", "fondkapremont_mode",
    "housetype_mode", "wallsmaterial_mode", "emergencystate_mode",
)


def nominal_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text column of the applicants as the smoothed default rate of its value among other training applicants."""
    train = read_table(spark, data_dir, "application_train").select(KEY, LABEL, *NOMINAL)
    train = train.join(contiguous_folds(train.select(KEY), KEY, 5), KEY)
    test = read_table(spark, data_dir, "application_test").select(KEY, *NOMINAL).withColumn("fold", F.lit(None).cast("int"))
    return TargetEncode.fit(train, NOMINAL, LABEL, "fold").apply(train.drop(LABEL).unionByName(test), KEY, "fold")


NOMINAL_TARGET_ENCODING_SQL = f"""
WITH f AS (
  SELECT sk_id_curr, CAST(CASE WHEN p < (n // 5 + 1) * (n % 5) THEN p // (n // 5 + 1) ELSE n % 5 + (p - (n // 5 + 1) * (n % 5)) // (n // 5) END AS INTEGER) AS fold
  FROM (SELECT sk_id_curr, row_number() OVER (ORDER BY sk_id_curr) - 1 AS p, count(*) OVER () AS n FROM application_train)
), t AS (SELECT * FROM application_train JOIN f USING (sk_id_curr)),
a AS (SELECT sk_id_curr, fold, {", ".join(NOMINAL)} FROM t UNION ALL SELECT sk_id_curr, -1, {", ".join(NOMINAL)} FROM application_test),
p AS (SELECT i AS fold, (SELECT avg(target) FROM t WHERE fold <> i) AS p FROM range(-1, 5) r(i)){"".join(f""",
e_{c} AS (SELECT {c} AS v, i AS fold, count(*) AS n, sum(target) AS s FROM t JOIN range(-1, 5) r(i) ON t.fold <> i GROUP BY ALL)""" for c in NOMINAL)}
SELECT sk_id_curr, {", ".join(f"(coalesce(e_{c}.s, 0) + p) / (coalesce(e_{c}.n, 0) + 1) AS te_{c}" for c in NOMINAL)}
FROM a JOIN p ON a.fold = p.fold
{" ".join(f"LEFT JOIN e_{c} ON e_{c}.fold = a.fold AND e_{c}.v IS NOT DISTINCT FROM a.{c}" for c in NOMINAL)}
"""
