"""Each single-feature job equals the matching column of the full build before imputation."""

import pytest

from memberlens import jobs
from memberlens.plans.member_features import member_features_before_fill
from memberlens.sources.tables import read_table
from tests.conftest import data_dir

SINGLE = {
    "tenure_years": jobs.tenure_years,
    "product_count": jobs.product_count,
    "has_direct_deposit": jobs.has_direct_deposit,
    "login_freq_90d": jobs.login_freq_90d,
    "avg_balance_trend": jobs.avg_balance_trend,
    "nsf_count_6m": jobs.nsf_count_6m,
    "debit_swipe_delta": jobs.debit_swipe_delta,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_feature_jobs_agree_with_the_build(spark, scale):
    folder = data_dir(scale)
    tables = [read_table(spark, folder, t) for t in ("members_raw", "accounts_raw", "txns_raw", "logins_raw")]
    before = {r["MemberID"]: r for r in member_features_before_fill(*tables).collect()}
    for name, job in SINGLE.items():
        single = {r[0]: r[1] for r in job(spark, folder).collect()}
        assert set(single) == set(before), name
        for member, value in single.items():
            fused = before[member][name]
            if value is None or fused is None:
                assert value is None and fused is None, (name, member)
            else:
                assert float(fused) == pytest.approx(float(value)), (name, member)
