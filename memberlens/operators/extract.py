"""Extracts of members, accounts and transactions for one run instant.

The filters are plain column predicates on the source tables, so Spark pushes
them into the Parquet (or JDBC) scan.  "Non-test member" is a semi join on
``MemberID``: it keeps a child row once however many member rows match, and
drops children with a null, unknown or test owner.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens import schemas
from memberlens.functions import lookback_start, pulled_at_stamp
from memberlens.session import materialize

MEMBER_COLUMNS = [f.name for f in schemas.MEMBERS.fields if f.name != "IsTestAccount"]
ACCOUNT_COLUMNS = [f.name for f in schemas.ACCOUNTS.fields]
TRANSACTION_COLUMNS = [f.name for f in schemas.TRANSACTIONS.fields]


def is_active_member() -> Column:
    """Status exactly 'A' and not a test account; a null in either fails."""
    return (F.col("MembershipStatus") == F.lit("A")) & (F.col("IsTestAccount").cast("int") == F.lit(0))


def is_open_account() -> Column:
    """Status exactly 'O' (open) or 'D' (dormant)."""
    return F.col("AccountStatus").isin("O", "D")


def is_not_reversed() -> Column:
    """IsReversed is false; a null flag fails."""
    return F.col("IsReversed") == F.lit(False)


def in_lookback(as_of: datetime, days: int, column: str = "TransactionDate") -> Column:
    """On or after midnight UTC of the run date minus ``days``; no upper bound."""
    return F.col(column) >= F.lit(lookback_start(as_of, days))


def non_test_member_ids(members: DataFrame) -> DataFrame:
    """MemberIDs of non-test members, whatever their status."""
    return members.where(F.col("IsTestAccount").cast("int") == F.lit(0)).select("MemberID")


def excluded_member_ids(df: DataFrame, members: DataFrame) -> DataFrame:
    """MemberIDs carried by ``df`` that do not belong to a non-test member:
    unknown owners, test members and members whose test flag is null.

    Computed from the distinct keys of ``df`` (reduced map-side), so a member
    with very many rows adds one row here.
    """
    keys = df.where(F.col("MemberID").isNotNull()).select("MemberID").distinct()
    status = members.groupBy("MemberID").agg(
        F.bool_or(F.col("IsTestAccount").cast("int") == F.lit(0)).alias("non_test")
    )
    return keys.join(status, on="MemberID", how="left").where(~F.coalesce(F.col("non_test"), F.lit(False))).select(
        "MemberID"
    )


def owned_by_non_test_member(df: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of a dimension-sized ``df`` (accounts) whose MemberID belongs to a
    non-test member: a semi join on MemberID."""
    return df.join(non_test_member_ids(members), on="MemberID", how="left_semi")


def staged_exclusions(df: DataFrame, members: DataFrame) -> DataFrame:
    """The excluded keys of ``df``, written once for every extract of a run:
    whether a key is excluded does not depend on the date window."""
    return materialize(excluded_member_ids(df, members))


def made_by_non_test_member(df: DataFrame, members: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """Rows of a fact table (transactions) whose MemberID belongs to a non-test member.

    An anti join with the keys to exclude (orphans, test members).  These are
    usually few, and as they are a written table Spark knows their size: it
    broadcasts them while they are small, so that no transaction is shuffled, and
    splits a hot member's rows when it has to shuffle.  ``excluded`` may come from
    a superset of ``df``'s keys.
    """
    excluded = staged_exclusions(df, members) if excluded is None else excluded
    return df.where(F.col("MemberID").isNotNull()).join(excluded, on="MemberID", how="left_anti")


def stamp(df: DataFrame, columns: list[str], as_of: datetime) -> DataFrame:
    return df.select(*columns, F.lit(pulled_at_stamp(as_of)).alias("pulled_at"))


def extract_members(members: DataFrame, as_of: datetime) -> DataFrame:
    """Active, non-test members with every source column but the test flag.

    A member row loaded twice stays twice, as the source holds it.
    """
    return stamp(members.where(is_active_member()), MEMBER_COLUMNS, as_of)


def extract_accounts(accounts: DataFrame, members: DataFrame, as_of: datetime) -> DataFrame:
    """Open or dormant accounts of non-test members; member status is not checked."""
    return stamp(owned_by_non_test_member(accounts.where(is_open_account()), members), ACCOUNT_COLUMNS, as_of)


def transactions_in_window(transactions: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Non-reversed transactions dated on or after the N-day lookback start."""
    return transactions.where(in_lookback(as_of, days) & is_not_reversed())


def extract_transactions(
    transactions: DataFrame,
    members: DataFrame,
    as_of: datetime,
    days: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Non-reversed transactions of non-test members in the last ``days`` days.

    Future-dated rows stay (there is no upper bound) and exact repeats stay repeated.
    """
    window = transactions_in_window(transactions, as_of, days)
    return stamp(made_by_non_test_member(window, members, excluded), TRANSACTION_COLUMNS, as_of)
