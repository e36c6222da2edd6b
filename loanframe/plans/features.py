"""Wide per-applicant feature tables for model training.

Text columns become integer codes learned on the training applicants. The code table of
all text columns is one distributed aggregate; when it is small (checked by counting) it
is applied as literal maps inside the projection, otherwise by joins. Detail tables are
reduced to one row per applicant (counts, numeric means, and a map with the share of every
category) before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanframe.functions.exprs import null_count, row_sum
from loanframe.operators.aggregate import distinct_rows
from loanframe.operators.centers import CenterStats
from loanframe.operators.ranking import row_numbers
from loanframe.plans.applicant import (
    AMOUNTS, BUILDING_COLUMNS, CONTACT_FLAGS, abs_distance_columns, ratio_columns,
)
from loanframe.plans.balances import valid_card_rows
from loanframe.plans.bureau import bureau_rows, credit_counts
from loanframe.sources.tables import KEY, LABEL, applicants, numeric_columns, read_table, text_columns


def _stack(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), null_token: str | None = None) -> DataFrame:
    value = (lambda c: F.coalesce(F.col(c).cast("string"), F.lit(null_token))) if null_token else (
        lambda c: F.col(c).cast("string")
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), value(c).alias("value")) for c in columns])
    return df.select(*keep, F.explode(pairs).alias("kv")).select(*keep, "kv.name", "kv.value")


def fit_text_codes(train: DataFrame, columns: Sequence[str], kind: str = "first_seen", order_by: str = KEY) -> DataFrame:
    """Code table (name, value, code) for several text columns at once.

    ``first_seen``: codes in order of each value's first row by ``order_by``; nulls get no code.
    ``sorted``: codes by code-point order with null as the class 'nan'.
    """
    if kind == "first_seen":
        stacked = _stack(train, columns, keep=[order_by]).where(F.col("value").isNotNull())
        first = stacked.groupBy("name", "value").agg(F.min(order_by).alias("_first"))
        ranked = row_numbers(first, "_first", "_rn", groups=["name"])
    elif kind == "sorted":
        values = _stack(train, columns, null_token="nan").distinct()
        ranked = row_numbers(values, "value", "_rn", groups=["name"], text=True)
    else:
        raise ValueError(f"unknown code kind {kind!r}")
    return ranked.select("name", "value", (F.col("_rn") - 1).cast("int").alias("code"))


def apply_text_codes(
    df: DataFrame, codes: DataFrame, columns: Sequence[str], kind: str = "first_seen", max_literal: int = 5_000
) -> DataFrame:
    """Replace each text column by its code; unseen values (and nulls for first_seen) get -1."""
    def value(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("nan")) if kind == "sorted" else F.col(c)

    # One bounded collect decides between literal maps and joins.
    rows = codes.limit(max_literal + 1).collect()
    if len(rows) <= max_literal:
        table: dict[str, dict[str, int]] = {c: {} for c in columns}
        for r in rows:
            table.setdefault(r["name"], {})[r["value"]] = r["code"]
        out = {}
        for c in columns:
            entries = table.get(c, {})
            if not entries:
                out[c] = F.lit(-1)
                continue
            lookup = F.create_map(*[x for k, v in entries.items() for x in (F.lit(k), F.lit(v))])
            out[c] = F.coalesce(F.element_at(lookup, value(c)), F.lit(-1)).cast("int")
        return df.withColumns(out)
    out_df = df
    for c in columns:
        one = codes.where(F.col("name") == c).select(F.col("value").alias("_v"), F.col("code").alias("_code"))
        out_df = (
            out_df.withColumn("_v", value(c)).join(one, "_v", "left")
            .withColumn(c, F.coalesce("_code", F.lit(-1)).cast("int")).drop("_v", "_code")
        )
    return out_df


def category_shares(detail: DataFrame, columns: Sequence[str], key: str = KEY) -> DataFrame:
    """(key, column_name, category, share): the share of the key's rows that hold each value of each text column.

    Missing values count in the denominator only. Every value has its own row, however many there are.
    """
    counts = _stack(detail, columns, keep=[key]).groupBy(key, "name", "value").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy(key, "name"))
    return counts.withColumn("share", share).where("value IS NOT NULL").select(key, F.col("name").alias("column_name"), F.col("value").alias("category"), "share")


def share_maps(shares: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key with a sparse vector of all its shares: a map from ``column=category`` to the share."""
    entry = F.struct(F.concat_ws("=", "column_name", "category"), "share")
    return shares.groupBy(key).agg(F.map_from_entries(F.collect_list(entry)).alias("shares"))


def detail_profile(detail: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """Per applicant: row count, mean of every numeric column, and a map with the share of every text category."""
    means = [F.avg(F.col(c).cast("double")).alias(f"{prefix}mean_{c}") for c in numeric_columns(detail, exclude=keys)]
    profile = detail.groupBy(KEY).agg(F.count("*").alias(f"{prefix}count"), *means)
    shares = share_maps(category_shares(detail, text_columns(detail, exclude=keys)))
    return profile.join(shares.withColumnRenamed("shares", f"{prefix}shares"), KEY, "left")


def detail_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every category of every text column in each applicant's previous applications and bureau credits."""
    details = {"prev": read_table(spark, data_dir, "previous_application"), "bureau": distinct_rows(read_table(spark, data_dir, "bureau"))}
    parts = [category_shares(d, text_columns(d)).select(KEY, F.lit(name).alias("source"), "column_name", "category", "share") for name, d in details.items()]
    return parts[0].unionByName(parts[1])


DETAIL_CATEGORY_SHARES_SQL = """
WITH long AS (
  SELECT 'prev' AS source, * FROM (UNPIVOT (SELECT * FROM previous_application) ON
      name_contract_type, weekday_appr_process_start, flag_last_appl_per_contract, name_cash_loan_purpose, name_contract_status,
      name_payment_type, code_reject_reason, name_client_type, name_goods_category, name_portfolio, name_product_type, channel_type,
      name_seller_industry, name_yield_group, product_combination
    INTO NAME column_name VALUE category)
  UNION ALL BY NAME
  SELECT 'bureau' AS source, * FROM (UNPIVOT (SELECT DISTINCT * FROM bureau) ON credit_active, credit_currency, credit_type
    INTO NAME column_name VALUE category)
), rows AS (
  SELECT 'prev' AS source, sk_id_curr, count(*) AS total FROM previous_application GROUP BY ALL
  UNION ALL SELECT 'bureau', sk_id_curr, count(*) FROM (SELECT DISTINCT * FROM bureau) GROUP BY ALL
)
SELECT sk_id_curr, source, column_name, category, count(*) / total AS share FROM long JOIN rows USING (source, sk_id_curr)
GROUP BY sk_id_curr, source, column_name, category, total
"""


def coded_applicants(spark: SparkSession, data_dir: str, kind: str = "first_seen", added: dict | None = None) -> DataFrame:
    """Both applicant tables with every text column coded from the training applicants.

    ``added`` columns are computed from the values before coding, which leaves no nulls.
    """
    people = applicants(spark, data_dir).withColumns(added or {})
    train = read_table(spark, data_dir, "application_train")
    text = text_columns(train, exclude=(KEY, LABEL))
    codes = fit_text_codes(train, text, kind)
    return apply_text_codes(people, codes, text, kind)


def stacking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded applicant columns plus prefixed previous-application and bureau profiles."""
    people = coded_applicants(spark, data_dir, "first_seen")
    prev = detail_profile(read_table(spark, data_dir, "previous_application"), "prev_", ("sk_id_prev", KEY))
    bureau = detail_profile(distinct_rows(read_table(spark, data_dir, "bureau")), "bureau_", ("sk_id_bureau", KEY))
    return people.join(prev, KEY, "left").join(bureau, KEY, "left")


def stacking_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide per-applicant table the shuffled-fold boosted model trains on (train and test)."""
    return stacking_features(spark, data_dir)


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded applicant columns with ratio, missing-count, centre-distance, bureau-count and
    contact features; every statistic fitted on the training applicants."""
    train = read_table(spark, data_dir, "application_train")
    nulls = null_count(BUILDING_COLUMNS)
    missing = {"building_null_count": nulls.cast("int"), "has_missing_building": (nulls > 0).cast("int")}
    people = coded_applicants(spark, data_dir, "first_seen", missing)
    stats = CenterStats.fit(train, [*AMOUNTS, "amt_req_credit_bureau_year"], ("mean", "median"))
    added = {
        **ratio_columns(),
        "amt_req_credit_bureau_year_filled": F.coalesce(
            F.col("amt_req_credit_bureau_year"), stats.get("mean", "amt_req_credit_bureau_year")
        ),
        **abs_distance_columns(stats, AMOUNTS),
        "contact_count": row_sum(CONTACT_FLAGS).cast("int"),
    }
    out = people.withColumns(added)
    counts = credit_counts(bureau_rows(spark, data_dir, ["credit_active"]))
    out = out.join(counts, KEY, "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("num_active_cbs", "num_credit_bureau_loans")}
    )
    return out


def engineered_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All engineered columns side by side for train and test applicants."""
    return engineered_features(spark, data_dir)


def weighted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-code applicant columns (missing is a class), numeric nulls -1, and per detail
    table the distinct detail ids and the mean of every numeric and sorted-coded text column."""
    people = coded_applicants(spark, data_dir, "sorted")
    details = (
        ("bureau", "sk_id_bureau", "bureau_"),
        ("previous_application", "sk_id_prev", "prev_"),
        ("pos_cash_balance", "sk_id_prev", "pos_"),
        ("credit_card_balance", "sk_id_prev", "card_"),
    )
    out = people
    for table, id_col, prefix in details:
        rows = valid_card_rows(spark, data_dir) if table == "credit_card_balance" else distinct_rows(read_table(spark, data_dir, table))
        text = text_columns(rows, exclude=(KEY, id_col))
        coded = apply_text_codes(rows, fit_text_codes(rows, text, "sorted"), text, "sorted") if text else rows
        numeric = numeric_columns(coded, exclude=(KEY, id_col))
        agg = coded.groupBy(KEY).agg(
            F.count_distinct(id_col).alias(f"{prefix}n_{id_col}"),
            *[F.avg(F.col(c).cast("double")).alias(f"{prefix}mean_{c}") for c in numeric],
        )
        out = out.join(agg, KEY, "left")
    fill = [c for c in numeric_columns(out) if c not in (KEY, LABEL)]
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(-1)) for c in fill})
