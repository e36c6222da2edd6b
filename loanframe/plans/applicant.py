"""Row-level applicant features and centre distances fitted on the training applicants.

Every job returns one row per applicant of both applicant tables. Statistics (means,
medians, modes, spreads) are fitted on ``application_train`` only and applied to train
and test alike, so adding test rows never changes a train result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.functions.exprs import DAY_SENTINEL, null_count, ratio, row_mean, row_sum
from loanframe.operators.attach import attach_lookup, stored_lookup
from loanframe.operators.centers import CenterStats, centroid_distance as centroid_expr, distance, group_means
from loanframe.operators.centers import mean_fill, mode_distance, modes
from loanframe.sources.tables import KEY, applicants, columns_matching, read_table

# The fourteen building measures; each comes as _avg, _mode and _medi.
BUILDING_MEASURES = (
    "apartments", "basementarea", "years_beginexpluatation", "years_build", "commonarea", "elevators",
    "entrances", "floorsmax", "floorsmin", "landarea", "livingapartments", "livingarea",
    "nonlivingapartments", "nonlivingarea",
)
# Building columns outside the measure triples.
BUILDING_EXTRA = ("totalarea_mode", "fondkapremont_mode", "housetype_mode", "wallsmaterial_mode", "emergencystate_mode")
BUILDING_COLUMNS = tuple(f"{m}_{s}" for m in BUILDING_MEASURES for s in ("avg", "mode", "medi")) + BUILDING_EXTRA

# The six contact flags.
CONTACT_FLAGS = ("flag_mobil", "flag_emp_phone", "flag_work_phone", "flag_cont_mobile", "flag_phone", "flag_email")

EXT_SOURCES = ("ext_source_1", "ext_source_2", "ext_source_3")
BUREAU_REQUESTS = tuple(
    f"amt_req_credit_bureau_{p}" for p in ("hour", "day", "week", "mon", "qrt", "year")
)
AMOUNTS = ("amt_annuity", "amt_credit", "amt_income_total", "amt_goods_price")
CENTROID_COLUMNS = ("amt_income_total", "amt_credit", "amt_goods_price", "days_birth")
PROFILE_ANSWERS = (
    "name_contract_type", "code_gender", "name_income_type", "name_education_type", "name_family_status",
    "name_housing_type",
)
AGE_EDGES = ((25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train")


def ratio_columns():
    """Income and annuity per day employed, annuity and goods price per unit of income."""
    return {
        "daily_income": ratio("amt_income_total", "days_employed"),
        "cost_of_annuity": ratio("amt_annuity", "days_employed"),
        "income_annuity_ratio": ratio("amt_annuity", "amt_income_total"),
        "income_goods_ratio": ratio("amt_goods_price", "amt_income_total"),
    }


def applicant_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of income, annuity and goods price; days_employed used as stored."""
    df = applicants(spark, data_dir, ["amt_income_total", "amt_annuity", "amt_goods_price", "days_employed"])
    return df.select(KEY, *[c.alias(n) for n, c in ratio_columns().items()])


APPLICANT_RATIOS_SQL = """
WITH a AS (SELECT sk_id_curr, amt_income_total, amt_annuity, amt_goods_price, days_employed FROM application_train
           UNION ALL SELECT sk_id_curr, amt_income_total, amt_annuity, amt_goods_price, days_employed FROM application_test)
SELECT sk_id_curr,
       amt_income_total / nullif(days_employed, 0) AS daily_income,
       amt_annuity / nullif(days_employed, 0) AS cost_of_annuity,
       amt_annuity / nullif(amt_income_total, 0) AS income_annuity_ratio,
       amt_goods_price / nullif(amt_income_total, 0) AS income_goods_ratio
FROM a
"""


def building_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the 47 building columns are missing (NaN counts) and whether any is."""
    df = applicants(spark, data_dir, BUILDING_COLUMNS)
    n = null_count(BUILDING_COLUMNS)
    return df.select(KEY, n.cast("int").alias("building_null_count"), (n > 0).alias("has_missing_building"))


def _null_or_nan(c: str, numeric: bool = True) -> str:
    return f"({c} IS NULL OR isnan({c}))" if numeric else f"({c} IS NULL)"


_BUILDING_NULLS = " + ".join(
    f"CAST({_null_or_nan(c, not c.endswith(('fondkapremont_mode', 'housetype_mode', 'wallsmaterial_mode', 'emergencystate_mode')))} AS INTEGER)"
    for c in BUILDING_COLUMNS
)
BUILDING_NULL_PROFILE_SQL = f"""
WITH a AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test),
n AS (SELECT sk_id_curr, CAST({_BUILDING_NULLS} AS INTEGER) AS building_null_count FROM a)
SELECT sk_id_curr, building_null_count, building_null_count > 0 AS has_missing_building FROM n
"""


def contact_flag_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of contact channels given among the six contact flags."""
    df = applicants(spark, data_dir, CONTACT_FLAGS)
    return df.select(KEY, row_sum(CONTACT_FLAGS).cast("int").alias("contact_count"))


CONTACT_FLAG_SUM_SQL = """
WITH a AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
SELECT sk_id_curr, CAST(""" + " + ".join(f"coalesce({c}, 0)" for c in CONTACT_FLAGS) + """ AS INTEGER) AS contact_count FROM a
"""


def document_flag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents supplied: sum over every column whose name contains 'flag_doc'."""
    df = applicants(spark, data_dir)
    docs = columns_matching(df, "flag_doc")
    return df.select(KEY, row_sum(docs).cast("bigint").alias("document_count"))


DOCUMENT_FLAG_COUNT_SQL = """
WITH a AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
SELECT sk_id_curr, CAST(""" + " + ".join(f"coalesce(flag_document_{i}, 0)" for i in range(2, 22)) + """ AS BIGINT) AS document_count FROM a
"""


def ext_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean and count of the present external scores."""
    df = applicants(spark, data_dir, EXT_SOURCES)
    present = sum(F.col(c).isNotNull().cast("int") for c in EXT_SOURCES)
    return df.select(
        KEY,
        row_sum(EXT_SOURCES).cast("double").alias("ext_sum"),
        row_mean(EXT_SOURCES).alias("ext_mean"),
        present.cast("int").alias("ext_count"),
    )


_EXT_CLEAN = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in EXT_SOURCES)
EXT_SOURCE_SUMMARY_SQL = f"""
WITH a AS (SELECT sk_id_curr, {_EXT_CLEAN} FROM application_train
           UNION ALL SELECT sk_id_curr, {_EXT_CLEAN} FROM application_test),
s AS (SELECT sk_id_curr,
             coalesce(ext_source_1, 0) + coalesce(ext_source_2, 0) + coalesce(ext_source_3, 0) AS ext_sum,
             CAST((ext_source_1 IS NOT NULL)::INT + (ext_source_2 IS NOT NULL)::INT + (ext_source_3 IS NOT NULL)::INT AS INTEGER) AS ext_count
      FROM a)
SELECT sk_id_curr, CAST(ext_sum AS DOUBLE) AS ext_sum, ext_sum / nullif(ext_count, 0) AS ext_mean, ext_count FROM s
"""


def bureau_request_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing bureau enquiry counts replaced by their training mean."""
    stats = CenterStats.fit(_train(spark, data_dir), BUREAU_REQUESTS, ("mean",))
    df = applicants(spark, data_dir, BUREAU_REQUESTS)
    return mean_fill(df, stats, BUREAU_REQUESTS).select(KEY, *BUREAU_REQUESTS)


_REQ_CLEAN = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in BUREAU_REQUESTS)
BUREAU_REQUEST_MEAN_FILL_SQL = f"""
WITH t AS (SELECT sk_id_curr, {_REQ_CLEAN} FROM application_train),
a AS (SELECT * FROM t UNION ALL SELECT sk_id_curr, {_REQ_CLEAN} FROM application_test),
m AS (SELECT {", ".join(f"avg({c}) AS m_{c}" for c in BUREAU_REQUESTS)} FROM t)
SELECT sk_id_curr, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in BUREAU_REQUESTS)} FROM a, m
"""


def days_employed_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days-employed sentinel replaced by the training mean of real values."""
    real = F.col("days_employed") < DAY_SENTINEL
    stats = CenterStats.fit(_train(spark, data_dir), ["days_employed"], ("mean",), where=real)
    df = applicants(spark, data_dir, ["days_employed"])
    fixed = F.when(real, F.col("days_employed").cast("double")).when(
        F.col("days_employed").isNotNull(), stats.get("mean", "days_employed")
    )
    return df.select(KEY, fixed.alias("days_employed_fixed"), (F.col("days_employed") >= DAY_SENTINEL).alias("employed_sentinel"))


DAYS_EMPLOYED_REPAIR_SQL = """
WITH m AS (SELECT avg(days_employed) AS m FROM application_train WHERE days_employed < 365243),
a AS (SELECT sk_id_curr, days_employed FROM application_train UNION ALL SELECT sk_id_curr, days_employed FROM application_test)
SELECT sk_id_curr,
       CASE WHEN days_employed < 365243 THEN CAST(days_employed AS DOUBLE) WHEN days_employed IS NOT NULL THEN m END AS days_employed_fixed,
       days_employed >= 365243 AS employed_sentinel
FROM a, m
"""


def age_years() -> Column:
    return F.floor(-F.col("days_birth") / F.lit(365.25)).cast("int")


def age_group() -> Column:
    """Ten-year age groups from the day of birth; null without one."""
    label = F.lit("65+")
    for edge, name in reversed(AGE_EDGES):
        label = F.when(age_years() < edge, name).otherwise(label)
    return F.when(age_years().isNotNull(), label)


def age_employment_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age group, recent-job flag and positive-days-employed flag from day offsets."""
    emp = F.col("days_employed")
    return applicants(spark, data_dir, ["days_birth", "days_employed"]).select(
        KEY, age_years().alias("age_years"), age_group().alias("age_group"), (emp > 0).alias("employed_positive"),
        ((emp >= -365) & (emp <= 0)).alias("recent_job"),
    )


AGE_EMPLOYMENT_BUCKETS_SQL = """
WITH a AS (SELECT sk_id_curr, days_birth, days_employed FROM application_train
           UNION ALL SELECT sk_id_curr, days_birth, days_employed FROM application_test),
b AS (SELECT *, CAST(floor(-days_birth / 365.25) AS INTEGER) AS age_years FROM a)
SELECT sk_id_curr, age_years,
       CASE WHEN age_years IS NULL THEN NULL WHEN age_years < 25 THEN '<25' WHEN age_years < 35 THEN '25-34'
            WHEN age_years < 45 THEN '35-44' WHEN age_years < 55 THEN '45-54' WHEN age_years < 65 THEN '55-64'
            ELSE '65+' END AS age_group,
       days_employed > 0 AS employed_positive,
       days_employed BETWEEN -365 AND 0 AS recent_job
FROM b
"""


def abs_distance_columns(stats: CenterStats, columns=AMOUNTS) -> dict:
    out = {}
    for c in columns:
        out[f"abs_diff_from_mean_{c}"] = distance(c, stats.get("mean", c), "abs")
        out[f"abs_diff_from_median_{c}"] = distance(c, stats.get("median", c), "abs")
    return out


def abs_distance_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute distance of the four amounts from their training mean and exact median."""
    stats = CenterStats.fit(_train(spark, data_dir), AMOUNTS, ("mean", "median"))
    df = applicants(spark, data_dir, AMOUNTS)
    return df.select(KEY, *[c.alias(n) for n, c in abs_distance_columns(stats).items()])


ABS_DISTANCE_MEAN_MEDIAN_SQL = f"""
WITH s AS (SELECT {", ".join(f"avg({c}) AS mean_{c}, median({c}) AS med_{c}" for c in AMOUNTS)} FROM application_train),
a AS (SELECT sk_id_curr, {", ".join(AMOUNTS)} FROM application_train UNION ALL SELECT sk_id_curr, {", ".join(AMOUNTS)} FROM application_test)
SELECT sk_id_curr, {", ".join(f"abs({c} - mean_{c}) AS abs_diff_from_mean_{c}, abs({c} - med_{c}) AS abs_diff_from_median_{c}" for c in AMOUNTS)}
FROM a, s
"""


def credit_signed_squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed and squared distance of the credit amount from the training mean."""
    stats = CenterStats.fit(_train(spark, data_dir), ["amt_credit"], ("mean",))
    df = applicants(spark, data_dir, ["amt_credit"])
    m = stats.get("mean", "amt_credit")
    return df.select(
        KEY,
        distance("amt_credit", m, "signed").alias("dist_from_mean_amt_credit"),
        distance("amt_credit", m, "squared").alias("sq_dist_from_mean_amt_credit"),
    )


CREDIT_SIGNED_SQUARED_DISTANCE_SQL = """
WITH m AS (SELECT avg(amt_credit) AS m FROM application_train),
a AS (SELECT sk_id_curr, amt_credit FROM application_train UNION ALL SELECT sk_id_curr, amt_credit FROM application_test)
SELECT sk_id_curr, amt_credit - m AS dist_from_mean_amt_credit, (amt_credit - m) * (amt_credit - m) AS sq_dist_from_mean_amt_credit
FROM a, m
"""


def centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance from the mean training applicant over standardised columns."""
    stats = CenterStats.fit(_train(spark, data_dir), CENTROID_COLUMNS, ("mean", "stddev_pop"))
    df = applicants(spark, data_dir, CENTROID_COLUMNS)
    return df.select(KEY, centroid_expr(stats, CENTROID_COLUMNS).alias("centroid_distance"))


CENTROID_DISTANCE_SQL = f"""
WITH s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in CENTROID_COLUMNS)} FROM application_train),
a AS (SELECT sk_id_curr, {", ".join(CENTROID_COLUMNS)} FROM application_train UNION ALL SELECT sk_id_curr, {", ".join(CENTROID_COLUMNS)} FROM application_test)
SELECT sk_id_curr, sqrt({" + ".join(f"coalesce(pow(({c} - m_{c}) / nullif(s_{c}, 0), 2), 0)" for c in CENTROID_COLUMNS)}) AS centroid_distance
FROM a, s
"""


def modal_profile_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of six categorical answers differ from the most common training answer."""
    mode_values = modes(_train(spark, data_dir), PROFILE_ANSWERS)
    df = applicants(spark, data_dir, PROFILE_ANSWERS)
    return df.select(KEY, mode_distance(mode_values, PROFILE_ANSWERS).cast("int").alias("mode_distance"))


_MODE_CTES = ",\n".join(
    f"m_{c} AS (SELECT {c} AS v FROM application_train WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    for c in PROFILE_ANSWERS
)
MODAL_PROFILE_DISTANCE_SQL = f"""
WITH {_MODE_CTES},
a AS (SELECT sk_id_curr, {", ".join(PROFILE_ANSWERS)} FROM application_train UNION ALL SELECT sk_id_curr, {", ".join(PROFILE_ANSWERS)} FROM application_test)
SELECT sk_id_curr, CAST({" + ".join(f"coalesce(({c} <> (SELECT v FROM m_{c}))::INT, 1)" for c in PROFILE_ANSWERS)} AS INTEGER) AS mode_distance
FROM a
"""


def income_type_credit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit minus the training mean credit of the same income type, raw and clipped at zero."""
    means = group_means(_train(spark, data_dir), "amt_credit", "name_income_type", "_group_mean")
    df = applicants(spark, data_dir, ["amt_credit", "name_income_type"])
    gap = F.col("amt_credit") - F.col("_group_mean")
    return attach_lookup(df, means, "name_income_type").select(
        KEY, gap.alias("credit_gap"), F.when(gap.isNotNull(), F.greatest(gap, F.lit(0.0))).alias("credit_gap_pos")
    )


INCOME_TYPE_CREDIT_GAP_SQL = """
WITH g AS (SELECT name_income_type, avg(amt_credit) AS m FROM application_train WHERE name_income_type IS NOT NULL GROUP BY 1),
a AS (SELECT sk_id_curr, amt_credit, name_income_type FROM application_train
      UNION ALL SELECT sk_id_curr, amt_credit, name_income_type FROM application_test)
SELECT sk_id_curr, amt_credit - m AS credit_gap,
       CASE WHEN amt_credit - m IS NULL THEN NULL ELSE greatest(amt_credit - m, 0) END AS credit_gap_pos
FROM a LEFT JOIN g USING (name_income_type)
"""


PEER_AMOUNTS = {"credit": "amt_credit", "goods": "amt_goods_price"}


def peer_groups() -> dict[str, Column]:
    """What an applicant is compared with: others of like age, contract, housing and employment."""
    employed = F.col("days_employed")
    return {
        "age": age_group(), "contract": F.col("name_contract_type"), "housing": F.col("name_housing_type"),
        "employment": F.when(employed > 0, "none").when(employed >= -365, "recent").when(employed.isNotNull(), "longer"),
    }


def peer_group_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit amount and goods price less their training means in each of the applicant's own groups.

    One aggregate over grouping sets gives the means of all groupings in a single pass.
    """
    columns = ["amt_credit", "amt_goods_price", "days_birth", "days_employed", "name_contract_type", "name_housing_type"]
    people = applicants(spark, data_dir, columns).withColumns({f"_{g}": value for g, value in peer_groups().items()})
    names = [f"_{g}" for g in peer_groups()]
    means = people.where("is_train").groupingSets([[F.col(n)] for n in names], *map(F.col, names)).agg(
        *(F.avg(amount).alias(f"mean_{kind}") for kind, amount in PEER_AMOUNTS.items())
    )
    means = stored_lookup(means)  # one row per group
    out = people
    for group, name in zip(peer_groups(), names):
        # Rows of the other groupings have null here, and null joins nothing.
        own = means.where(F.col(name).isNotNull()).select(name, *(F.col(f"mean_{kind}").alias(f"_{kind}_{group}") for kind in PEER_AMOUNTS))
        out = out.join(own, name, "left")
    gap = lambda kind, group: (F.col(PEER_AMOUNTS[kind]) - F.col(f"_{kind}_{group}")).alias(f"{kind}_gap_{group}")
    return out.select(KEY, *(gap(kind, group) for kind in PEER_AMOUNTS for group in peer_groups()))


_PEERS = ("age", "contract", "housing", "employment")
PEER_GROUP_DISTANCE_SQL = f"""
WITH a AS (
  SELECT sk_id_curr, amt_credit, amt_goods_price, days_birth, days_employed, name_contract_type, name_housing_type, true AS is_train FROM application_train
  UNION ALL BY NAME
  SELECT sk_id_curr, amt_credit, amt_goods_price, days_birth, days_employed, name_contract_type, name_housing_type, false AS is_train FROM application_test
), g AS (
  SELECT sk_id_curr, is_train, name_contract_type AS contract, name_housing_type AS housing,
         CASE WHEN isnan(amt_credit) THEN NULL ELSE amt_credit END AS credit, CASE WHEN isnan(amt_goods_price) THEN NULL ELSE amt_goods_price END AS goods,
         CASE WHEN days_employed > 0 THEN 'none' WHEN days_employed >= -365 THEN 'recent' WHEN days_employed < -365 THEN 'longer' END AS employment,
         CASE WHEN y IS NULL THEN NULL WHEN y < 25 THEN '<25' WHEN y < 35 THEN '25-34' WHEN y < 45 THEN '35-44' WHEN y < 55 THEN '45-54'
              WHEN y < 65 THEN '55-64' ELSE '65+' END AS age
  FROM (SELECT *, floor(-days_birth / 365.25) AS y FROM a)
)
SELECT sk_id_curr, {", ".join(
    f"CASE WHEN {g} IS NOT NULL THEN {k} - avg({k}) FILTER (WHERE is_train) OVER (PARTITION BY {g}) END AS {k}_gap_{g}" for k in ("credit", "goods") for g in _PEERS
)} FROM g
"""


def approx_median_distance(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Absolute distance of credit from an approximate training median (rank error <= 1/accuracy)."""
    stats = CenterStats.fit(_train(spark, data_dir), ["amt_credit"], ("approx_median",), approx_accuracy=accuracy)
    c = stats.get("approx_median", "amt_credit")
    df = applicants(spark, data_dir, ["amt_credit"])
    return df.select(KEY, c.alias("approx_center"), distance("amt_credit", c, "abs").alias("abs_diff_from_median_amt_credit"))


def approx_income_deciles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles 1..9 of income over train and test applicants."""
    df = applicants(spark, data_dir, ["amt_income_total"])
    probs = [i / 10 for i in range(1, 10)]
    q = df.agg(F.percentile_approx("amt_income_total", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "income")).select(
        (F.col("i") + 1).cast("int").alias("decile"), F.col("income").cast("double")
    )


DAY_OFFSETS = ("days_birth", "days_employed", "days_registration", "days_id_publish", "days_last_phone_change")


def day_offset_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed distance of each day offset from its mean over training applicants; "no value" counts as the mean."""
    real = [F.avg(F.when(F.col(c) < DAY_SENTINEL, F.col(c).cast("double"))).alias(c) for c in DAY_OFFSETS]
    means = _train(spark, data_dir).agg(*real).first()
    apart = lambda c: F.when(F.col(c) >= DAY_SENTINEL, F.lit(0.0)).otherwise(F.col(c) - F.lit(means[c]).cast("double"))
    return applicants(spark, data_dir, DAY_OFFSETS).select(KEY, *[apart(c).alias(f"dist_from_mean_{c}") for c in DAY_OFFSETS])


DAY_OFFSET_DISTANCE_SQL = f"""
WITH m AS (SELECT {", ".join(f"avg({c}) FILTER (WHERE {c} < 365243) AS m_{c}" for c in DAY_OFFSETS)} FROM application_train),
a AS (SELECT sk_id_curr, {", ".join(DAY_OFFSETS)} FROM application_train UNION ALL SELECT sk_id_curr, {", ".join(DAY_OFFSETS)} FROM application_test)
SELECT sk_id_curr, {", ".join(f"CASE WHEN {c} >= 365243 THEN 0.0 ELSE {c} - m_{c} END AS dist_from_mean_{c}" for c in DAY_OFFSETS)} FROM a, m
"""
