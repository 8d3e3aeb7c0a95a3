"""Jobs over a folder of source tables: ``job(spark, data_dir, ...)`` -> DataFrame.

Each job reads the tables it needs from ``data_dir`` (one Parquet dataset per
table, named as in ``memberlens.sources.tables``), runs at the UTC instant
``as_of`` and returns a lazy DataFrame, or the written result read back for
jobs that publish data.  Jobs that write take an output folder; by default
they use a new folder under the session's checkpoint directory.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens import schemas
from memberlens.config import (
    FEATURE_COLUMNS,
    FLAG_FEATURES,
    LONG_LOOKBACK_DAYS,
    NSF_STRICT_PATTERN,
    NUMERIC_FEATURES,
    SHORT_LOOKBACK_DAYS,
)
from memberlens.functions import as_of_instant, feature_date_stamp
from memberlens.operators import extract as ex
from memberlens.operators import features as ft
from memberlens.operators.impute import approx_medians, exact_medians, medians_row, null_counts_and_medians
from memberlens.operators.impute import imputation_report as imputation_rows
from memberlens.plans.member_features import build_member_features, member_features_before_fill
from memberlens.session import materialize, prepare, run_folder
from memberlens.sources import snapshots
from memberlens.sources.feature_store import FeatureStore
from memberlens.sources.tables import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    FEATURE_VERSIONS,
    LOGIN_LOADS,
    LOGINS,
    MEMBER_CHANGES,
    MEMBER_OUTCOMES,
    MEMBERS,
    TRANSACTION_FEED_TEXT,
    TRANSACTIONS,
    read_table,
)

log = logging.getLogger(__name__)


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, data_dir, name) for name in names]


def _members_with(parts: ft.FeatureInputs, part: DataFrame | None, columns: list) -> DataFrame:
    """One row per distinct extracted member with columns of one feature part."""
    members = ft.distinct_members(parts.members)
    if part is not None:
        members = members.join(part, on="MemberID", how="left")
    return members.select("MemberID", *columns)


def _parts(spark, data_dir, as_of, with_logins=False, nsf_patterns=None) -> ft.FeatureInputs:
    members, accounts, transactions = _read(spark, data_dir, MEMBERS, ACCOUNTS, TRANSACTIONS)
    logins = read_table(spark, data_dir, LOGINS) if with_logins else None
    return ft.feature_inputs(members, accounts, transactions, logins, as_of_instant(as_of), nsf_patterns)


# --- single features, before imputation -------------------------------------------


def tenure_years(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Years of membership of each active, non-test member at the run instant."""
    as_of = as_of_instant(as_of)
    (members,) = _read(spark, data_dir, MEMBERS)
    rows = ft.distinct_members(ex.extract_members(members, as_of).select("MemberID", "MembershipOpenDate"))
    return rows.select("MemberID", ft.tenure_years(F.col("MembershipOpenDate"), as_of).cast("double").alias("tenure_years"))


def product_count(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Distinct account types among each member's open or dormant accounts."""
    as_of = as_of_instant(as_of)
    members, accounts = _read(spark, data_dir, MEMBERS, ACCOUNTS)
    rows = ft.distinct_members(ex.extract_members(members, as_of).select("MemberID"))
    counts = ft.product_counts(ex.extract_accounts(accounts, members, as_of))
    return rows.join(counts, on="MemberID", how="left").select("MemberID", "product_count")


def has_direct_deposit(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """True for members with an ACH or payroll-like credit in the 90-day extract, else null."""
    parts = _parts(spark, data_dir, as_of)
    return _members_with(parts, parts.activity, ["has_direct_deposit"])


def login_freq_90d(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Logins in the 90 × 24 hours before the run instant, null when none."""
    as_of = as_of_instant(as_of)
    members, logins = _read(spark, data_dir, MEMBERS, LOGINS)
    rows = ft.distinct_members(ex.extract_members(members, as_of).select("MemberID"))
    return rows.join(ft.login_counts(logins, as_of), on="MemberID", how="left").select(
        "MemberID", F.col("login_freq_90d").cast("long")
    )


def account_opening_balance(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Balance of each account at the start of the 90-day window."""
    parts = _parts(spark, data_dir, as_of)
    return parts.openings.select("AccountID", F.col("opening_balance").cast("decimal(16,2)"))


def avg_balance_trend(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Current minus opening balances summed over each member's accounts."""
    parts = _parts(spark, data_dir, as_of)
    return _members_with(parts, parts.accounts, ["avg_balance_trend"])


def nsf_count_6m(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """NSF and overdraft-fee descriptions per member in the 180-day extract."""
    parts = _parts(spark, data_dir, as_of)
    return _members_with(parts, parts.activity, [F.col("nsf_long").cast("long").alias("nsf_count_6m")])


def nsf_count_strict(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The NSF count with NSF matched only as a whole word."""
    parts = _parts(spark, data_dir, as_of, nsf_patterns={"nsf": NSF_STRICT_PATTERN})
    return _members_with(parts, parts.activity, [F.col("nsf_long").cast("long").alias("nsf_count_strict")])


def debit_swipe_delta(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """POS debits in the last 30 days minus the prior 30, null when both are 0."""
    parts = _parts(spark, data_dir, as_of)
    return _members_with(parts, parts.activity, [F.col("debit_swipe_delta").cast("long")])


# --- the feature table --------------------------------------------------------------


def _build(spark, data_dir, as_of, with_logins=True, long_window=True, zero_absent=False):
    members, accounts, transactions = _read(spark, data_dir, MEMBERS, ACCOUNTS, TRANSACTIONS)
    logins = read_table(spark, data_dir, LOGINS) if with_logins else None
    return build_member_features(
        members, accounts, transactions, logins, as_of=as_of, long_window=long_window, zero_absent=zero_absent
    )


def member_feature_build(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The member feature table with median imputation and run stamps."""
    return _build(spark, data_dir, as_of).features


def member_feature_build_fallback(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None
) -> DataFrame:
    """The feature build without its optional inputs: no logins, NSF from 90 days."""
    return _build(spark, data_dir, as_of, with_logins=False, long_window=False).features


def member_features_zero_absent(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None
) -> DataFrame:
    """The feature table with absent activity counted as 0 instead of the median."""
    return _build(spark, data_dir, as_of, zero_absent=True).features


def _before_fill(spark, data_dir, as_of) -> DataFrame:
    members, accounts, transactions, logins = _read(spark, data_dir, MEMBERS, ACCOUNTS, TRANSACTIONS, LOGINS)
    return member_features_before_fill(members, accounts, transactions, logins, as_of=as_of)


def feature_medians(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Exact median of each numeric feature before imputation: the fill values."""
    before = materialize(_before_fill(spark, data_dir, as_of))
    return medians_row(spark, exact_medians(before, NUMERIC_FEATURES))


def feature_medians_approx(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Approximate (rank-bounded, never interpolated) medians of the numeric features."""
    return approx_medians(_before_fill(spark, data_dir, as_of), NUMERIC_FEATURES)


IMPUTATION_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("fill", T.StringType()),
        T.StructField("fill_value", T.DoubleType()),
    ]
)


def imputation_report(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """For each feature column with nulls before imputation: how many, and the fill used."""
    before = materialize(_before_fill(spark, data_dir, as_of))
    counts, medians = null_counts_and_medians(before, FEATURE_COLUMNS, NUMERIC_FEATURES)
    rows = imputation_rows(counts, medians, FLAG_FEATURES, FEATURE_COLUMNS)
    return spark.createDataFrame(rows, IMPUTATION_REPORT_SCHEMA)


def anonymous_feature_release(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Write the features for outside analysts, each row's place and birth shared by at least ``k``; read back."""
    from memberlens.operators.release import anonymous_features

    (members,) = _read(spark, data_dir, MEMBERS)
    path = out_dir or run_folder(spark, "anonymous-features")
    anonymous_features(_build(spark, data_dir, as_of).features, members, k).write.parquet(path)
    return spark.read.parquet(path)


def member_segments(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, k: int = 6, out_dir: str | None = None
) -> DataFrame:
    """Each member's segment of similar behaviour; a profile of the segments is written to ``out_dir``."""
    from memberlens.operators.segments import member_segments as segments
    from memberlens.operators.segments import segment_profile

    features = materialize(_build(spark, data_dir, as_of).features)
    divided = materialize(segments(features, k))
    segment_profile(features, divided).write.parquet(out_dir or run_folder(spark, "segment-profile"))
    return divided


# --- extracts -------------------------------------------------------------------------


def _snapshot_and_read(spark, df: DataFrame, root: str, name: str, as_of, days, schema) -> DataFrame:
    path = snapshots.write_snapshot(df, snapshots.snapshot_path(root, name, as_of, days))
    return snapshots.read_snapshot(spark, path, schema)


def extract_members(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, snapshot_root: str | None = None
) -> DataFrame:
    """Active, non-test members, saved as a raw CSV snapshot and read back."""
    as_of = as_of_instant(as_of)
    (members,) = _read(spark, data_dir, MEMBERS)
    root = snapshot_root or run_folder(spark, "raw")
    schema = schemas.with_pulled_at(schemas.without(schemas.MEMBERS, "IsTestAccount"))
    return _snapshot_and_read(spark, ex.extract_members(members, as_of), root, "members", as_of, None, schema)


def extract_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, snapshot_root: str | None = None
) -> DataFrame:
    """Open or dormant accounts of non-test members, saved as a raw CSV snapshot and read back."""
    as_of = as_of_instant(as_of)
    members, accounts = _read(spark, data_dir, MEMBERS, ACCOUNTS)
    root = snapshot_root or run_folder(spark, "raw")
    schema = schemas.with_pulled_at(schemas.ACCOUNTS)
    return _snapshot_and_read(spark, ex.extract_accounts(accounts, members, as_of), root, "accounts", as_of, None, schema)


def _extract_transactions(spark, data_dir, as_of, days, snapshot_root) -> DataFrame:
    as_of = as_of_instant(as_of)
    members, transactions = _read(spark, data_dir, MEMBERS, TRANSACTIONS)
    root = snapshot_root or run_folder(spark, "raw")
    schema = schemas.with_pulled_at(schemas.TRANSACTIONS)
    extract = ex.extract_transactions(transactions, members, as_of, days)
    return _snapshot_and_read(spark, extract, root, "transactions", as_of, days, schema)


def extract_transactions_90d(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, snapshot_root: str | None = None
) -> DataFrame:
    """Non-reversed transactions of non-test members from the last 90 days, snapshotted."""
    return _extract_transactions(spark, data_dir, as_of, SHORT_LOOKBACK_DAYS, snapshot_root)


def extract_transactions_180d(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, snapshot_root: str | None = None
) -> DataFrame:
    """Non-reversed transactions of non-test members from the last 180 days, snapshotted."""
    return _extract_transactions(spark, data_dir, as_of, LONG_LOOKBACK_DAYS, snapshot_root)


def raw_snapshot_write(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, snapshot_root: str | None = None
) -> DataFrame:
    """Save the four extracts as CSV snapshots and count the rows read back from each."""
    from memberlens.plans.nightly import SNAPSHOT_SCHEMAS, staged_extracts, write_raw_snapshots
    from memberlens.session import temporary_stages

    as_of = as_of_instant(as_of)
    members, accounts, transactions = _read(spark, data_dir, MEMBERS, ACCOUNTS, TRANSACTIONS)
    root = snapshot_root or run_folder(spark, "raw")
    with temporary_stages(spark):
        paths = write_raw_snapshots(staged_extracts(members, accounts, transactions, as_of), as_of, root)
    counts = None
    for name, path in paths.items():
        part = snapshots.read_snapshot(spark, path, SNAPSHOT_SCHEMAS[name]).select(F.lit(name).alias("snapshot"))
        counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("snapshot").agg(F.count(F.lit(1)).alias("row_count"))


# --- the feature store -----------------------------------------------------------------


def _seeded_store(spark: SparkSession, data_dir: str, store_root: str | None) -> FeatureStore:
    """The store at ``store_root``; one without versions starts with the feature_versions table."""
    (versions,) = _read(spark, data_dir, FEATURE_VERSIONS)
    store = FeatureStore(spark, store_root or run_folder(spark, "feature-store"))
    if store_root is None or store.is_empty():
        store.seed(versions)
    return store


def feature_store_publish(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, store_root: str | None = None
) -> DataFrame:
    """Publish the run's features into the store (replacing that date only); the whole store read back."""
    store = _seeded_store(spark, data_dir, store_root)
    store.publish(_build(spark, data_dir, as_of).features, feature_date_stamp(as_of_instant(as_of)))
    return store.versions()


def latest_rebuild(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild latest from the newest committed dated version; latest read back."""
    store = _seeded_store(spark, data_dir, store_root)
    store.rebuild_latest()
    return store.latest()


def feature_write_summary(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rows written, feature columns and stored size of each dated version."""
    return _seeded_store(spark, data_dir, store_root).summary()


def validate_feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks of every stored feature version, per feature_date, with the overall verdict."""
    from memberlens.operators.quality import validate_features

    (versions,) = _read(spark, data_dir, FEATURE_VERSIONS)
    return validate_features(versions, by=["feature_date"])


def feature_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored version and feature column: nulls, mean, median and the change since the previous version."""
    from memberlens.operators.drift import feature_version_drift as drift

    (versions,) = _read(spark, data_dir, FEATURE_VERSIONS)
    return drift(versions)


def nightly_feature_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | str | None = None,
    store_root: str | None = None,
    snapshot_root: str | None = None,
) -> DataFrame:
    """The scheduled job: snapshots, build without logins, publish, validate; the published version."""
    from memberlens.plans.nightly import run_nightly

    members, accounts, transactions = _read(spark, data_dir, MEMBERS, ACCOUNTS, TRANSACTIONS)
    store = _seeded_store(spark, data_dir, store_root)
    root = snapshot_root or run_folder(spark, "raw")
    return run_nightly(members, accounts, transactions, store, root, as_of).version


# --- the raw text feed ---------------------------------------------------------------


def parse_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw text transaction snapshot as typed columns; junk values become null."""
    from memberlens.operators.raw_feed import parse_transactions

    (feed,) = _read(spark, data_dir, TRANSACTION_FEED_TEXT)
    return parse_transactions(feed)


def raw_transaction_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted and rejected feed rows; the rejected rows with their reason, read back."""
    from memberlens.operators.raw_feed import quarantine, read_rejected

    (feed,) = _read(spark, data_dir, TRANSACTION_FEED_TEXT)
    path = out_dir or run_folder(spark, "feed-quarantine")
    quarantine(feed, path)
    return read_rejected(spark, path)


def snapshot_feature_build(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The feature table from saved extracts, with the text feed as their only transactions."""
    from memberlens.operators.raw_feed import parse_transactions
    from memberlens.plans.member_features import build_from_extracts

    as_of = as_of_instant(as_of)
    members, accounts, feed = _read(spark, data_dir, MEMBERS, ACCOUNTS, TRANSACTION_FEED_TEXT)
    extracts = ex.extract_members(members, as_of), ex.extract_accounts(accounts, members, as_of)
    return build_from_extracts(*extracts, parse_transactions(feed), as_of=as_of).features


# --- profiles and integrity reports -------------------------------------------------


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls of every column of the member, account and transaction tables."""
    from memberlens.operators.profiling import column_null_profile as profile

    members, accounts, transactions = _read(spark, data_dir, MEMBERS, ACCOUNTS, TRANSACTIONS)
    return profile({MEMBERS: members, ACCOUNTS: accounts, TRANSACTIONS: transactions})


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose member or account reference has no parent row, per relation."""
    from memberlens.operators.profiling import orphan_reference_report as report

    return report(*_read(spark, data_dir, MEMBERS, ACCOUNTS, TRANSACTIONS, LOGINS))


def txn_owner_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose MemberID differs from their account's owner."""
    from memberlens.operators.profiling import transaction_owner_mismatch

    accounts, transactions = _read(spark, data_dir, ACCOUNTS, TRANSACTIONS)
    return transaction_owner_mismatch(transactions, accounts)


def transaction_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the transaction table with each TransactionID once to a new folder; read back."""
    from memberlens.operators.profiling import deduplicate_transactions

    (transactions,) = _read(spark, data_dir, TRANSACTIONS)
    path = out_dir or run_folder(spark, "transactions-dedup")
    deduplicate_transactions(transactions).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.TRANSACTIONS).parquet(path)


def daily_transacting_members_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members transacting on each UTC day, over the whole table."""
    from memberlens.operators.profiling import daily_transacting_members_approx as daily

    (transactions,) = _read(spark, data_dir, TRANSACTIONS)
    return daily(transactions)


# --- ledger checks ---------------------------------------------------------------------


def running_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: rows checked, breaks of the running balance and the first break."""
    from memberlens.operators.ledger import running_balance_breaks as breaks

    (transactions,) = _read(spark, data_dir, TRANSACTIONS)
    return breaks(transactions)


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's stored balance against the running balance of its latest transaction."""
    from memberlens.operators.ledger import balance_reconciliation as reconcile

    accounts, transactions = _read(spark, data_dir, ACCOUNTS, TRANSACTIONS)
    return reconcile(accounts, transactions)


def average_daily_balance(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Mean, lowest and overdrawn daily balances of each account over the 90 days before the run date."""
    from memberlens.operators.daily_balances import average_daily_balance as average

    (transactions,) = _read(spark, data_dir, TRANSACTIONS)
    return average(transactions, as_of_instant(as_of))


def balance_change_points(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The levels each account's balance held in the 180 days before the run date, and when it moved."""
    from memberlens.operators.balance_levels import balance_change_points as change_points

    (transactions,) = _read(spark, data_dir, TRANSACTIONS)
    return change_points(transactions, as_of_instant(as_of))


def shared_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members linked by the accounts they use, as groups such as households."""
    from memberlens.operators.households import shared_account_groups as groups

    return groups(*_read(spark, data_dir, ACCOUNTS, TRANSACTIONS))


def reversal_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every transaction: cancelled by a standing reversal or not, chain depth and root."""
    from memberlens.operators.ledger import resolve_reversals

    (transactions,) = _read(spark, data_dir, TRANSACTIONS)
    return resolve_reversals(transactions)


# --- ordered and partitioned stores of the extract ---------------------------------------


def ordered_transaction_snapshot(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The 180-day extract numbered in source order (member, account, date, id; nulls first)."""
    from memberlens.operators.ordering import number_rows

    as_of = as_of_instant(as_of)
    members, transactions = _read(spark, data_dir, MEMBERS, TRANSACTIONS)
    keys = ["MemberID", "AccountID", "TransactionDate", "TransactionID"]
    extract = ex.extract_transactions(transactions, members, as_of, LONG_LOOKBACK_DAYS).select(*keys)
    numbered = number_rows(extract, [F.col(k).asc_nulls_first() for k in keys])
    return numbered.select("position", "TransactionID", "MemberID", "AccountID", "TransactionDate")


def transaction_date_store(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the 180-day extract partitioned by UTC transaction date; read back."""
    from memberlens.sources.transaction_store import read_by_date, write_by_date

    as_of = as_of_instant(as_of)
    members, transactions = _read(spark, data_dir, MEMBERS, TRANSACTIONS)
    path = out_dir or run_folder(spark, "transactions-by-date")
    write_by_date(ex.extract_transactions(transactions, members, as_of, LONG_LOOKBACK_DAYS), path)
    return read_by_date(spark, path)


# --- streams -----------------------------------------------------------------------------


def stream_daily_member_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the transaction table into the daily member activity table; the table once caught up."""
    from memberlens.sources.tables import table_path
    from memberlens.streaming.activity import activity_table, start_activity_stream

    prepare(spark)
    root = out_dir or run_folder(spark, "stream-activity")
    query = start_activity_stream(spark, table_path(data_dir, TRANSACTIONS), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return activity_table(f"{root}/table").read(spark)


def stream_login_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the login table into the daily login count table; the table once caught up."""
    from memberlens.sources.tables import table_path
    from memberlens.streaming.activity import login_table, start_login_stream

    prepare(spark)
    root = out_dir or run_folder(spark, "stream-logins")
    query = start_login_stream(spark, table_path(data_dir, LOGINS), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return login_table(f"{root}/table").read(spark)


# --- churn -------------------------------------------------------------------------------


def churn_score(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Score each member's likelihood of leaving, trained on churn labels.

    Members whose MemberID is a multiple of 5 are held out of training.
    """
    from memberlens.operators.churn import churn_scores
    from memberlens.session import materialize as _materialize

    features = _materialize(_build(spark, data_dir, as_of).features)
    (outcomes,) = _read(spark, data_dir, MEMBER_OUTCOMES)
    return churn_scores(features, outcomes, holdout=F.pmod(F.col("MemberID"), F.lit(5)) == 0)


def scored_feature_publish(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, store_root: str | None = None
) -> DataFrame:
    """Publish a run's features with their churn scores and validate them; the whole store, read back."""
    from memberlens.operators.churn import churn_scores
    from memberlens.operators.quality import log_report, overall_passed, validate_features

    as_of = as_of_instant(as_of)
    features = materialize(_build(spark, data_dir, as_of).features)
    (outcomes,) = _read(spark, data_dir, MEMBER_OUTCOMES)
    scores = churn_scores(features, outcomes, holdout=F.pmod(F.col("MemberID"), F.lit(5)) == 0)
    store = _seeded_store(spark, data_dir, store_root)
    day = store.publish(features.join(scores, "MemberID", "left"), feature_date_stamp(as_of))
    report = materialize(validate_features(store.version(day)))
    log_report(report)
    if not overall_passed(report):
        log.warning("the scored version of %s did not pass its checks", day)
    return store.versions()


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-28",
    end: str = "2024-01-30",
) -> DataFrame:
    """The features the nightly run had built on each day of [start, end] at 02:00 UTC, from what was known then."""
    from datetime import date as _date

    from memberlens.plans.backfill import backfill_from_changes, run_instants

    tables = _read(spark, data_dir, MEMBER_CHANGES, ACCOUNT_CHANGES, TRANSACTIONS)
    return backfill_from_changes(*tables, run_instants(_date.fromisoformat(start), _date.fromisoformat(end)))


def churn_training_set(
    spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write features as known one, two and three weeks before ``as_of``, each with whether the member left within a week; read back."""
    from datetime import timedelta

    from memberlens.plans.backfill import churn_training_set as training_set

    tables = _read(spark, data_dir, MEMBER_CHANGES, ACCOUNT_CHANGES, TRANSACTIONS, LOGIN_LOADS)
    instants = [as_of_instant(as_of) - timedelta(days=days) for days in (7, 14, 21)]
    examples = training_set(*tables, instants)
    path = out_dir or run_folder(spark, "churn-training")
    examples.write.mode("errorifexists").parquet(path)
    return spark.read.schema(examples.schema).parquet(path)


def churn_holdout_report(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """ROC AUC and calibration of the churn score on held-out members (MemberID a multiple of 5)."""
    from memberlens.operators.churn import churn_scores, holdout_report

    features = materialize(_build(spark, data_dir, as_of).features)
    (outcomes,) = _read(spark, data_dir, MEMBER_OUTCOMES)
    holdout = F.pmod(F.col("MemberID"), F.lit(5)) == 0
    return holdout_report(churn_scores(features, outcomes, holdout), outcomes, holdout)
