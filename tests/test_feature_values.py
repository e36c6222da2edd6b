"""Wide feature tables and drift figures against single-feature jobs and plain Python."""

import math

import numpy as np
import pytest

from oracle import data_dir
from loanframe.functions.exprs import canonical_status, folded
from loanframe.plans.applicant import building_null_profile
from loanframe.plans.bureau import bureau_credit_counts
from loanframe.plans.features import engineered_features, stacking_features


def test_wide_tables_agree_with_single_feature_jobs(spark):
    folder = data_dir("odd")
    single = {r[0]: r[1] for r in building_null_profile(spark, folder).select("sk_id_curr", "building_null_count").collect()}
    wide = engineered_features(spark, folder).select("sk_id_curr", "building_null_count").collect()
    assert {r[0]: r[1] for r in wide} == single
    credits = {r.sk_id_curr: r.num_credit_bureau_loans for r in bureau_credit_counts(spark, folder).collect()}
    assert {r[0]: r[1] or 0 for r in stacking_features(spark, folder).select("sk_id_curr", "bureau_count").collect()} == credits


def stability_index(train, test):
    """The index by its definition: groups cut at the training deciles, missing values as one more."""
    a, b = np.sort(train[~np.isnan(train)]), test[~np.isnan(test)]
    cuts = sorted({a[math.ceil(d * len(a) / 10) - 1] for d in range(1, 10)}) if len(a) else []
    total = 0.0
    for low, high in zip([-math.inf, *cuts], [*cuts, math.inf]):
        p, q = (((v > low) & (v <= high)).sum() / n for v, n in ((a, len(train)), (b, len(test))))
        p, q = max(p, 1e-4), max(q, 1e-4)
        total += (q - p) * math.log(q / p)
    p, q = (max(np.isnan(v).mean(), 1e-4) for v in (train, test))
    return total + (q - p) * math.log(q / p)


def test_statuses_with_any_white_space(spark):
    df = spark.createDataFrame([("\tActive\r\n",), (" other ",), (None,)], "s string")
    assert [r[0] for r in df.select(canonical_status("s")).collect()] == ["Active", " other ", None]
    assert df.select(folded("s")).first()[0] == "active"
