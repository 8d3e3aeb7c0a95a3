"""Reference SQL, kept beside each job's code, that states a job's result
over the source tables registered as views under their table names
(members_raw, accounts_raw, txns_raw, logins_raw, ...).

The SQL is written for DuckDB and serves as an independent statement of what
a job returns; the test suite runs both and compares them.  Jobs without an
exact statement (approximations, streams, written stores) have no entry.
"""

from __future__ import annotations

from importlib import resources

SQL_FILES = {
    "tenure_years": "operators/sql/tenure_years.sql",
    "product_count": "operators/sql/product_count.sql",
    "has_direct_deposit": "operators/sql/has_direct_deposit.sql",
    "login_freq_90d": "operators/sql/login_freq_90d.sql",
    "account_opening_balance": "operators/sql/account_opening_balance.sql",
    "nsf_count_6m": "operators/sql/nsf_count_6m.sql",
    "debit_swipe_delta": "operators/sql/debit_swipe_delta.sql",
    "feature_medians": "operators/sql/feature_medians.sql",
    "extract_members": "operators/sql/extract_members.sql",
    "extract_accounts": "operators/sql/extract_accounts.sql",
    "extract_transactions_180d": "operators/sql/extract_transactions_180d.sql",
    "transaction_date_store": "operators/sql/transaction_date_store.sql",
    "ordered_transaction_snapshot": "operators/sql/ordered_transaction_snapshot.sql",
    "column_null_profile": "operators/sql/column_null_profile.sql",
    "orphan_reference_report": "operators/sql/orphan_reference_report.sql",
    "txn_owner_mismatch": "operators/sql/txn_owner_mismatch.sql",
    "transaction_dedup": "operators/sql/transaction_dedup.sql",
    "running_balance_breaks": "operators/sql/running_balance_breaks.sql",
    "latest_rebuild": "operators/sql/latest_rebuild.sql",
    "validate_features": "operators/sql/validate_features.sql",
    "average_daily_balance": "operators/sql/average_daily_balance.sql",
    "balance_reconciliation": "operators/sql/balance_reconciliation.sql",
}


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return resources.files("memberlens").joinpath(SQL_FILES[name]).read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in SQL_FILES}
