import pytest

from oracle import compare_with_sql, data_dir
from loanframe.plans import quality as Q

CASES = [
    (Q.applicant_ingest, Q.APPLICANT_INGEST_SQL),
    (Q.applicant_detail_counts, Q.APPLICANT_DETAIL_COUNTS_SQL),
    (Q.orphan_key_report, Q.ORPHAN_KEY_REPORT_SQL),
    (Q.submission_write, Q.SUBMISSION_WRITE_SQL),
    (Q.card_balance_upsert, Q.CARD_BALANCE_UPSERT_SQL),
    (Q.applicant_credit_profile, Q.APPLICANT_CREDIT_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, folder):
    compare_with_sql(spark, fn, sql, data_dir(folder))


def test_card_merge_ignores_batching_and_repeats(spark):
    """Newer deliveries merged first, older ones after, then all again: the one-pass table."""
    from pyspark.sql import functions as F

    from loanframe.session import fresh_dir
    from loanframe.sources.sinks import read_keyed, upsert_latest
    from loanframe.sources.tables import read_table

    folder = data_dir("odd")
    rows = read_table(spark, folder, "credit_card_balance").select(*Q.CARD_COLUMNS)
    stamp = F.unix_micros(F.col("loaded_at").cast("timestamp")).cast("double")
    cut = rows.select(stamp.alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    target = fresh_dir(spark, "test-card-batches")
    keys, order = ["sk_id_prev", "months_balance"], ["loaded_at"]
    upsert_latest(spark, rows.where(stamp > cut), target, keys, order)
    upsert_latest(spark, rows.where(stamp <= cut), target, keys, order)
    upsert_latest(spark, rows, target, keys, order)
    batched = sorted(map(tuple, read_keyed(spark, target).select(*Q.CARD_COLUMNS).collect()))
    once = sorted(map(tuple, Q.card_balance_upsert(spark, folder).collect()))
    assert batched == once
    # merging the same deliveries into an existing table changes nothing
    again = sorted(map(tuple, Q.card_balance_upsert(spark, folder, target).collect()))
    assert again == once
