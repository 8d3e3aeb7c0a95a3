"""The seven member features, as aggregates keyed by MemberID.

Transactions are never shuffled row by row.  One scan of the long (180-day)
window is reduced map-side to one row per (AccountID, MemberID) pair; only
those partial aggregates cross the network.  The non-test-member filter of the
extracts depends on MemberID alone, so it is applied to the pairs after the
reduction instead of to every transaction.  A busy account or member therefore
costs one partial row per map task, not a hot shuffle partition.

From the pairs (staged once, so the transactions are read once), a roll-up by
MemberID gives the activity features (direct deposit, NSF count, POS swipes)
and a roll-up by AccountID gives each account's opening balance.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.config import (
    DIRECT_DEPOSIT_PATTERN,
    LOGIN_WINDOW_DAYS,
    LONG_LOOKBACK_DAYS,
    NSF_PATTERN,
    SHORT_LOOKBACK_DAYS,
    SWIPE_WINDOW_DAYS,
)
from memberlens.functions import as_of_lit, elapsed_days, lookback_start, order_key, pattern_found, trailing_start
from memberlens.operators.extract import (
    extract_accounts,
    extract_members,
    non_test_member_ids,
    transactions_in_window,
)
from memberlens.session import materialize


def tenure_years(open_date: Column, as_of: datetime | Column) -> Column:
    """Whole 24-hour days since the open date, divided by 365.25 and rounded
    half-up to 4 places; negative for a future date, null for a null date."""
    as_of = as_of if isinstance(as_of, Column) else as_of_lit(as_of)
    return F.round(elapsed_days(as_of, open_date) / F.lit(365.25), 4)


def is_direct_deposit(as_of: datetime, short_days: int = SHORT_LOOKBACK_DAYS) -> Column:
    """A payroll credit in the short window."""
    in_short = F.col("TransactionDate") >= F.lit(lookback_start(as_of, short_days))
    return F.coalesce(in_short & is_payroll_credit(), F.lit(False))


def is_payroll_credit() -> Column:
    """A credit on the ACH channel or with a payroll-like description."""
    credit = F.col("Amount") > F.lit(0)
    ach = F.coalesce(F.col("ChannelCode") == F.lit("ACH"), F.lit(False))
    payroll = pattern_found(F.col("Description"), DIRECT_DEPOSIT_PATTERN)
    return F.coalesce(credit & (ach | payroll), F.lit(False))


def pair_activity(
    transactions: DataFrame,
    as_of: datetime,
    nsf_patterns: dict[str, str] | None = None,
    short_days: int = SHORT_LOOKBACK_DAYS,
    long_days: int = LONG_LOOKBACK_DAYS,
) -> DataFrame:
    """Reduce the long-window transactions to one row per (AccountID, MemberID).

    ``transactions`` are raw rows; the window and reversal filters are applied
    here so they reach the scan.  ``nsf_patterns`` maps an output name to a fee
    pattern; each gets a long-window and a short-window count.
    """
    nsf_patterns = nsf_patterns or {"nsf": NSF_PATTERN}
    date = F.col("TransactionDate")
    in_short = date >= F.lit(lookback_start(as_of, short_days))
    recent = trailing_start(as_of, SWIPE_WINDOW_DAYS)
    earlier = trailing_start(as_of, 2 * SWIPE_WINDOW_DAYS)
    pos_debit = in_short & (F.col("Amount") < F.lit(0)) & (F.col("ChannelCode") == F.lit("POS"))
    key = order_key(date, F.col("TransactionID"))
    balance_key = F.when(in_short & F.col("RunningBalance").isNotNull(), key)
    amount_key = F.when(in_short & F.col("Amount").isNotNull(), key)

    fee_counts = []
    for name, pattern in nsf_patterns.items():
        hit = pattern_found(F.col("Description"), pattern)
        fee_counts.append(F.count_if(hit).alias(f"{name}_long"))
        fee_counts.append(F.count_if(hit & in_short).alias(f"{name}_short"))

    window = transactions_in_window(transactions, as_of, long_days)
    return window.groupBy("AccountID", "MemberID").agg(
        F.count_if(in_short).alias("rows_short"),
        F.max(is_direct_deposit(as_of, short_days)).alias("direct_deposit"),
        *fee_counts,
        F.count_if(pos_debit & (date >= F.lit(recent))).alias("swipes_recent"),
        F.count_if(pos_debit & (date >= F.lit(earlier)) & (date < F.lit(recent))).alias("swipes_prior"),
        # Earliest non-null value of each column in the short window, ordered by
        # date then TransactionID; the two may come from different rows.
        F.min(balance_key).alias("first_balance_key"),
        F.min_by("RunningBalance", balance_key).alias("first_balance"),
        F.min(amount_key).alias("first_amount_key"),
        F.min_by("Amount", amount_key).alias("first_amount"),
    )


def whole_extract_activity(transactions: DataFrame, as_of: datetime, nsf_pattern: str = NSF_PATTERN) -> DataFrame:
    """``pair_activity`` of a saved 90-day extract, taken as it is: every row counts, whatever its date or flags.

    Rows may come from text, so a date, id or amount can be missing.  For opening balances,
    rows without a date come last; of rows with equal date and id the smallest amounts count.
    """
    date = F.col("TransactionDate")
    recent = date >= F.lit(trailing_start(as_of, SWIPE_WINDOW_DAYS))
    earlier = (date >= F.lit(trailing_start(as_of, 2 * SWIPE_WINDOW_DAYS))) & ~recent
    pos_debit = (F.col("Amount") < F.lit(0)) & (F.col("ChannelCode") == F.lit("POS"))
    order = order_key(date, F.col("TransactionID"), nulls_last=True)
    fees = pattern_found(F.col("Description"), nsf_pattern)

    def first(column: str) -> Column:
        """The first known value after its place in the order, so that equal places fall to the smallest value."""
        return F.min(F.when(F.col(column).isNotNull(), F.struct(order.alias("key"), F.col(column).alias("value"))))

    return transactions.groupBy("AccountID", "MemberID").agg(
        F.count(F.lit(1)).alias("rows_short"),
        F.max(is_payroll_credit()).alias("direct_deposit"),
        F.count_if(fees).alias("nsf_long"),
        F.count_if(fees).alias("nsf_short"),
        F.count_if(pos_debit & recent).alias("swipes_recent"),
        F.count_if(pos_debit & earlier).alias("swipes_prior"),
        first("RunningBalance").alias("first_balance_key"),
        first("RunningBalance")["value"].alias("first_balance"),
        first("Amount").alias("first_amount_key"),
        first("Amount")["value"].alias("first_amount"),
    )


def extracted_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the pairs whose MemberID is a non-test member: the extract's member filter.

    Written as an inner join with the distinct member keys rather than a semi
    join: the optimizer pushes a semi join below the aggregate, which would
    shuffle raw transactions by MemberID again; an inner join stays above it.
    """
    return pairs.join(non_test_member_ids(members).distinct(), on="MemberID", how="inner")


def member_activity(pairs: DataFrame, nsf_names: list[str] | None = None) -> DataFrame:
    """Activity features per transaction MemberID.

    ``direct_deposit`` is true or null, the counts are null when zero, and
    ``swipes_recent`` / ``swipes_prior`` feed the swipe delta.
    """
    nsf_names = nsf_names or ["nsf"]
    sums = []
    for name in nsf_names:
        sums.append(F.nullif(F.sum(f"{name}_long"), F.lit(0)).alias(f"{name}_long"))
        sums.append(F.nullif(F.sum(f"{name}_short"), F.lit(0)).alias(f"{name}_short"))
    recent = F.sum("swipes_recent")
    prior = F.sum("swipes_prior")
    return pairs.groupBy("MemberID").agg(
        F.when(F.max("direct_deposit"), F.lit(True)).alias("has_direct_deposit"),
        *sums,
        F.when(recent + prior > 0, recent - prior).alias("debit_swipe_delta"),
    )


def account_openings(pairs: DataFrame) -> DataFrame:
    """Opening balance of every account with a short-window transaction:
    the first RunningBalance minus the first Amount, exact in decimal."""
    per_account = (
        pairs.where(F.col("AccountID").isNotNull())
        .groupBy("AccountID")
        .agg(
            F.sum("rows_short").alias("rows_short"),
            F.min_by("first_balance", "first_balance_key").alias("first_balance"),
            F.min_by("first_amount", "first_amount_key").alias("first_amount"),
        )
        .where(F.col("rows_short") > 0)
    )
    return per_account.select("AccountID", (F.col("first_balance") - F.col("first_amount")).alias("opening_balance"))


def distinct_type_count() -> Column:
    """Distinct non-null AccountTypeCode values in a group, compared exactly.

    A member's set of type codes is tiny, so collecting it keeps the
    aggregate single-level (count_distinct beside other aggregates would
    expand every row and add a second aggregation level).
    """
    return F.size(F.collect_set("AccountTypeCode")).cast("long")


def product_counts(accounts_extract: DataFrame) -> DataFrame:
    """product_count per account owner, from the account extract alone."""
    return accounts_extract.groupBy("MemberID").agg(distinct_type_count().alias("product_count"))


def account_features(accounts_extract: DataFrame, openings: DataFrame) -> DataFrame:
    """product_count and avg_balance_trend per account owner.

    Each account starts at its opening balance, or at its current balance when
    it has none, so an idle account adds 0.  Current and start balances are
    summed separately: an account with a null current balance and a known
    opening subtracts that opening.
    """
    accounts = accounts_extract.select("AccountID", "MemberID", "AccountTypeCode", "CurrentBalance")
    joined = accounts.join(openings, on="AccountID", how="left")
    start = F.coalesce(F.col("opening_balance"), F.col("CurrentBalance"))
    current_total = F.coalesce(F.sum("CurrentBalance"), F.lit(0))
    start_total = F.coalesce(F.sum(start), F.lit(0))
    return joined.groupBy("MemberID").agg(
        distinct_type_count().alias("product_count"),
        F.round(current_total - start_total, 2).cast("double").alias("avg_balance_trend"),
    )


def login_counts(logins: DataFrame, as_of: datetime, days: int = LOGIN_WINDOW_DAYS) -> DataFrame:
    """Logins per member at or after the run instant minus ``days`` × 24 h.

    Repeated rows each count; a null LoginDate never counts.
    """
    since = F.lit(trailing_start(as_of, days))
    return logins.where(F.col("LoginDate") >= since).groupBy("MemberID").agg(F.count("*").alias("login_freq_90d"))


@dataclass
class FeatureInputs:
    """Per-member feature parts of one run, each keyed by MemberID."""

    members: DataFrame  # extract rows: MemberID, MembershipOpenDate (repeats kept)
    activity: DataFrame  # member_activity
    accounts: DataFrame  # account_features
    logins: DataFrame | None  # login_counts, or None when no login table is given
    openings: DataFrame  # account_openings


def feature_inputs(
    members: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame | None,
    logins: DataFrame | None,
    as_of: datetime,
    nsf_patterns: dict[str, str] | None = None,
    pairs: DataFrame | None = None,
) -> FeatureInputs:
    """Build every per-member part from the raw source tables.

    ``pairs`` may carry a ready ``pair_activity`` result (as the backfill
    derives from daily partials); then ``transactions`` is not read.
    """
    nsf_patterns = nsf_patterns or {"nsf": NSF_PATTERN}
    if pairs is None:
        pairs = pair_activity(transactions, as_of, nsf_patterns)
    return extracted_feature_inputs(
        extract_members(members, as_of),
        extract_accounts(accounts, members, as_of),
        extracted_pairs(pairs, members),
        logins,
        as_of,
        list(nsf_patterns),
    )


def extracted_feature_inputs(
    members: DataFrame, accounts: DataFrame, pairs: DataFrame, logins: DataFrame | None, as_of: datetime, nsf_names: list[str]
) -> FeatureInputs:
    """Build every per-member part from the member and account extracts and the
    ``pair_activity`` of extracted transactions."""
    # Staged: both roll-ups read this small table, so the transactions are scanned once.
    pairs = materialize(pairs)
    openings = account_openings(pairs)
    return FeatureInputs(
        members=members.select("MemberID", "MembershipOpenDate"),
        activity=member_activity(pairs, nsf_names),
        accounts=account_features(accounts, openings),
        logins=login_counts(logins, as_of) if logins is not None else None,
        openings=openings,
    )


def distinct_members(member_rows: DataFrame) -> DataFrame:
    """One row per MemberID of the member extract (repeated rows are copies)."""
    return member_rows.dropDuplicates(["MemberID"])
