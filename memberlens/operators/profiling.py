"""Profiles and integrity reports over the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions import utc_date
from memberlens.session import materialize


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count, null_count) for every column.

    One aggregate per table counts rows and the nulls of all its columns in a
    single scan; repeated rows count.  Empty strings are not null.
    """
    profiles = None
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
        )
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("__rows").alias("row_count"),
                F.col(f"n{i}").alias("null_count"),
            )
            for i, c in enumerate(df.columns)
        ]
        profile = counts.select(F.inline(F.array(*entries)))
        profiles = profile if profiles is None else profiles.unionByName(profile)
    return profiles


def _reference_counts(child_keys: DataFrame, parent_keys: DataFrame, relation: str) -> DataFrame:
    """Counts of child rows, of null-key rows and of orphans for one relation.

    ``child_keys`` has (key, n): child rows already counted per key, so each
    distinct key is joined once however many rows carry it.
    """
    parents = parent_keys.select(F.col("key")).distinct().withColumn("found", F.lit(True))
    # Null keys never enter the join, so they cannot gather in one partition.
    keyed = (
        child_keys.where(F.col("key").isNotNull())
        .join(parents, on="key", how="left")
        .select("n", F.lit(False).alias("null_key"), F.col("found").isNull().alias("orphan"))
    )
    null_keys = child_keys.where(F.col("key").isNull()).select("n", F.lit(True).alias("null_key"), F.lit(False).alias("orphan"))
    return keyed.unionByName(null_keys).agg(
        F.lit(relation).alias("relation"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(F.col("orphan"), F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
    )


def orphan_reference_report(
    members: DataFrame, accounts: DataFrame, transactions: DataFrame, logins: DataFrame
) -> DataFrame:
    """Child rows whose MemberID or AccountID has no parent row, per relation.

    Children are first reduced to row counts per key (map-side, so a hot key is
    a single row per task), then joined to the distinct parent keys.
    """
    member_keys = members.select(F.col("MemberID").alias("key"))
    account_keys = accounts.select(F.col("AccountID").alias("key"))

    def counted(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))

    # One scan of the transactions feeds both transaction relations.
    txn_pairs = transactions.groupBy("AccountID", "MemberID").agg(F.count(F.lit(1)).alias("n"))
    txn_by_account = txn_pairs.groupBy(F.col("AccountID").alias("key")).agg(F.sum("n").alias("n"))
    txn_by_member = txn_pairs.groupBy(F.col("MemberID").alias("key")).agg(F.sum("n").alias("n"))
    return (
        _reference_counts(counted(accounts, "MemberID"), member_keys, "account_member")
        .unionByName(_reference_counts(txn_by_account, account_keys, "txn_account"))
        .unionByName(_reference_counts(txn_by_member, member_keys, "txn_member"))
        .unionByName(_reference_counts(counted(logins, "MemberID"), member_keys, "login_member"))
    )


def transaction_owner_mismatch(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions whose MemberID differs from their account's (non-null) owner.

    First the transactions are reduced to distinct (AccountID, MemberID) pairs
    and compared with the owners; only the mismatched pairs are then joined
    back to the transactions; Spark broadcasts that written table while it is small.
    Exact repeats give one row per TransactionID.
    """
    owners = accounts.where(F.col("MemberID").isNotNull()).select(
        "AccountID", F.col("MemberID").alias("owner_member_id")
    )
    pairs = transactions.select("AccountID", "MemberID").distinct()
    mismatched = materialize(
        pairs.join(owners, on="AccountID", how="inner").where(F.col("MemberID") != F.col("owner_member_id"))
    )
    rows = transactions.select("TransactionID", "AccountID", "MemberID").join(
        mismatched, on=["AccountID", "MemberID"], how="inner"
    )
    return rows.dropDuplicates(["TransactionID"]).select(
        "TransactionID",
        "AccountID",
        F.col("MemberID").alias("txn_member_id"),
        "owner_member_id",
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """One row per TransactionID (repeated loads are identical copies)."""
    return transactions.dropDuplicates(["TransactionID"])


def daily_transacting_members_approx(transactions: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Approximate distinct members per UTC transaction date (HyperLogLog++).

    Every row with a date counts: reversed, repeated, future-dated and orphan
    rows alike.  Sketches merge map-side, so a busy day or member adds no skew.
    """
    return (
        transactions.where(F.col("TransactionDate").isNotNull())
        .groupBy(utc_date(F.col("TransactionDate")).alias("txn_date"))
        .agg(F.approx_count_distinct("MemberID", rsd=relative_error).cast("long").alias("members"))
    )
