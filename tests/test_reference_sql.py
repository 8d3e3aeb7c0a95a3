"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from memberlens import jobs
from memberlens.reference_sql import SQL_FILES, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

JOBS = {
    "tenure_years": jobs.tenure_years,
    "product_count": jobs.product_count,
    "has_direct_deposit": jobs.has_direct_deposit,
    "login_freq_90d": jobs.login_freq_90d,
    "account_opening_balance": jobs.account_opening_balance,
    "avg_balance_trend": jobs.avg_balance_trend,
    "nsf_count_6m": jobs.nsf_count_6m,
    "nsf_count_strict": jobs.nsf_count_strict,
    "debit_swipe_delta": jobs.debit_swipe_delta,
    "member_feature_build": jobs.member_feature_build,
    "member_feature_build_fallback": jobs.member_feature_build_fallback,
    "member_features_zero_absent": jobs.member_features_zero_absent,
    "feature_medians": jobs.feature_medians,
    "imputation_report": jobs.imputation_report,
    "extract_members": jobs.extract_members,
    "extract_accounts": jobs.extract_accounts,
    "extract_transactions_90d": jobs.extract_transactions_90d,
    "extract_transactions_180d": jobs.extract_transactions_180d,
    "transaction_date_store": jobs.transaction_date_store,
    "ordered_transaction_snapshot": jobs.ordered_transaction_snapshot,
    "column_null_profile": jobs.column_null_profile,
    "orphan_reference_report": jobs.orphan_reference_report,
    "txn_owner_mismatch": jobs.txn_owner_mismatch,
    "transaction_dedup": jobs.transaction_dedup,
    "running_balance_breaks": jobs.running_balance_breaks,
    "latest_rebuild": jobs.latest_rebuild,
    "validate_features": jobs.validate_feature_versions,
    "nightly_feature_run": jobs.nightly_feature_run,
    "feature_store_publish": jobs.feature_store_publish,
    "average_daily_balance": jobs.average_daily_balance,
    "balance_reconciliation": jobs.balance_reconciliation,
}


def test_every_reference_sql_has_a_job():
    assert set(SQL_FILES) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(JOBS[name](spark, folder), folder, reference_sql(name))
