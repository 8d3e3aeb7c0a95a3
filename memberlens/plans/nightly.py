"""The nightly job: extract, build, publish, validate.

1. Extract members, accounts and transactions (90 and 180 days) and save
   each extract as a raw CSV snapshot named by table, lookback and run date.
   An empty member extract stops the run before anything is written.
2. Build the member features from the same extracts, without a login table
   (the 180-day window feeds the NSF count).
3. Publish the dated version, then refresh "latest" from the committed files.
4. Validate the committed version.  Failed checks are reported and logged
   but do not fail the run.  With ``require_valid`` "latest" is only
   refreshed once the version passed, so consumers never see a failing one.

Rerunning (or restarting after a stop) for the same date rewrites the same
snapshots and the same date partition, so the run is idempotent.

Each source is read once: what the run needs of it is staged first, and
snapshots and features both come from there, so they always agree.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens import schemas
from memberlens.config import LONG_LOOKBACK_DAYS, SHORT_LOOKBACK_DAYS
from memberlens.functions import as_of_instant, feature_date_stamp
from memberlens.operators import extract as ex
from memberlens.operators.quality import log_report, overall_passed, validate_features
from memberlens.plans.member_features import build_from_extracts
from memberlens.session import materialize, temporary_stages
from memberlens.sources import snapshots
from memberlens.sources.feature_store import FeatureStore

log = logging.getLogger(__name__)


@dataclass
class NightlyResult:
    feature_date: str
    version: DataFrame  # the published version, read back from the store
    report: DataFrame  # validation report of that version
    passed: bool
    snapshot_paths: dict[str, str]
    summary: DataFrame  # rows written, feature columns and stored size of the version
    latest_refreshed: bool


# The source's order of each extract, for ordered snapshots.
SNAPSHOT_ORDER = {
    "members": ["MemberID"],
    "accounts": ["MemberID", "AccountID"],
    "transactions_90d": ["MemberID", "AccountID", "TransactionDate", "TransactionID"],
    "transactions_180d": ["MemberID", "AccountID", "TransactionDate", "TransactionID"],
}


def staged_extracts(members: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """The four extracts of a run by snapshot name, over staged rows of the sources."""
    members = materialize(members)
    window = materialize(ex.transactions_in_window(transactions, as_of, LONG_LOOKBACK_DAYS))
    excluded = ex.staged_exclusions(window, members)
    return {
        "members": ex.extract_members(members, as_of),
        "accounts": materialize(ex.extract_accounts(accounts, members, as_of)),
        "transactions_180d": ex.extract_transactions(window, members, as_of, LONG_LOOKBACK_DAYS, excluded),
        "transactions_90d": ex.extract_transactions(window, members, as_of, SHORT_LOOKBACK_DAYS, excluded),
    }


def write_raw_snapshots(
    extracts: dict[str, DataFrame],
    as_of: datetime,
    snapshot_root: str,
    columns: dict[str, list[str]] | None = None,
    ordered: bool = False,
) -> dict[str, str]:
    """Save the four extracts as CSV snapshots; returns snapshot name -> path.

    ``columns`` may limit a snapshot to some columns (for instance to keep
    names, birth dates and SSN digits out of the raw files).  ``ordered``
    sorts each snapshot in the source's order (a distributed range sort).
    """
    as_of = as_of_instant(as_of)
    paths = {
        "members": snapshots.snapshot_path(snapshot_root, "members", as_of),
        "accounts": snapshots.snapshot_path(snapshot_root, "accounts", as_of),
        "transactions_90d": snapshots.snapshot_path(snapshot_root, "transactions", as_of, SHORT_LOOKBACK_DAYS),
        "transactions_180d": snapshots.snapshot_path(snapshot_root, "transactions", as_of, LONG_LOOKBACK_DAYS),
    }
    writes = []
    for name, df in extracts.items():
        if columns and name in columns:
            df = df.select(*columns[name])
        if ordered:
            df = df.orderBy(*[F.col(c).asc_nulls_first() for c in SNAPSHOT_ORDER[name] if c in df.columns])
        writes.append((df, paths[name]))
    # The four writes are independent Spark jobs; submitted together they
    # share the executors instead of waiting on each other's small stages.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(snapshots.write_snapshot, df, path) for df, path in writes]:
            done.result()
    return paths


SNAPSHOT_SCHEMAS = {
    "members": schemas.with_pulled_at(schemas.without(schemas.MEMBERS, "IsTestAccount")),
    "accounts": schemas.with_pulled_at(schemas.ACCOUNTS),
    "transactions_90d": schemas.with_pulled_at(schemas.TRANSACTIONS),
    "transactions_180d": schemas.with_pulled_at(schemas.TRANSACTIONS),
}


def run_nightly(
    members: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    store: FeatureStore,
    snapshot_root: str,
    as_of: datetime | str | None = None,
    require_valid: bool = False,
    snapshot_columns: dict[str, list[str]] | None = None,
) -> NightlyResult:
    as_of = as_of_instant(as_of)
    with temporary_stages(members.sparkSession):
        extracts = staged_extracts(members, accounts, transactions, as_of)
        if extracts["members"].isEmpty():
            raise ValueError("no member rows to build features for; nothing written")
        # The snapshots and the feature build read the same extracts but do not
        # depend on each other, so they run side by side.
        with ThreadPoolExecutor(max_workers=1) as pool:
            snapshots_written = pool.submit(write_raw_snapshots, extracts, as_of, snapshot_root, snapshot_columns)
            build = build_from_extracts(
                extracts["members"], extracts["accounts"], extracts["transactions_90d"], extracts["transactions_180d"], as_of=as_of
            )
            paths = snapshots_written.result()
        feature_date = store.publish(build.features, feature_date_stamp(as_of), refresh_latest=not require_valid)
    version = store.version(feature_date)
    report = validate_features(version)
    passed = overall_passed(report)
    log_report(report)
    refreshed = not require_valid
    if not passed:
        log.warning("nightly run %s: validation failed; see the report", feature_date)
    elif require_valid:
        store.write_latest(feature_date)
        refreshed = True
    summary = store.summary().where(F.col("feature_date") == F.lit(feature_date))
    return NightlyResult(feature_date, version, report, passed, paths, summary, refreshed)
