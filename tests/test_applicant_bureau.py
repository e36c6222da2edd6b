import pytest

from oracle import compare_with_sql, data_dir
from loanframe.plans import applicant as A
from loanframe.plans import bureau as B

CASES = [
    (A.applicant_ratios, A.APPLICANT_RATIOS_SQL),
    (A.building_null_profile, A.BUILDING_NULL_PROFILE_SQL),
    (A.contact_flag_sum, A.CONTACT_FLAG_SUM_SQL),
    (A.document_flag_count, A.DOCUMENT_FLAG_COUNT_SQL),
    (A.ext_source_summary, A.EXT_SOURCE_SUMMARY_SQL),
    (A.bureau_request_mean_fill, A.BUREAU_REQUEST_MEAN_FILL_SQL),
    (A.days_employed_repair, A.DAYS_EMPLOYED_REPAIR_SQL),
    (A.age_employment_buckets, A.AGE_EMPLOYMENT_BUCKETS_SQL),
    (A.abs_distance_mean_median, A.ABS_DISTANCE_MEAN_MEDIAN_SQL),
    (A.credit_signed_squared_distance, A.CREDIT_SIGNED_SQUARED_DISTANCE_SQL),
    (A.centroid_distance, A.CENTROID_DISTANCE_SQL),
    (A.modal_profile_distance, A.MODAL_PROFILE_DISTANCE_SQL),
    (A.income_type_credit_gap, A.INCOME_TYPE_CREDIT_GAP_SQL),
    (B.bureau_active_sums, B.BUREAU_ACTIVE_SUMS_SQL),
    (B.active_credit_income_ratios, B.ACTIVE_CREDIT_INCOME_RATIOS_SQL),
    (B.bureau_overdue_count, B.BUREAU_OVERDUE_COUNT_SQL),
    (B.bureau_bad_credit_count, B.BUREAU_BAD_CREDIT_COUNT_SQL),
    (B.ever_bad_credit_flag, B.EVER_BAD_CREDIT_FLAG_SQL),
    (B.bureau_status_diversity, B.BUREAU_STATUS_DIVERSITY_SQL),
    (B.bureau_latest_status, B.BUREAU_LATEST_STATUS_SQL),
    (B.bureau_credit_counts, B.BUREAU_CREDIT_COUNTS_SQL),
    (B.bureau_status_shares, B.BUREAU_STATUS_SHARES_SQL),
    (B.credit_count_on_detail, B.CREDIT_COUNT_ON_DETAIL_SQL),
    (B.credit_active_ordinal, B.CREDIT_ACTIVE_ORDINAL_SQL),
    (B.bureau_clean, B.BUREAU_CLEAN_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, folder):
    compare_with_sql(spark, fn, sql, data_dir(folder))
