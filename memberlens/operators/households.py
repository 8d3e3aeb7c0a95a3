"""Members who use the same accounts, directly or through others, as one group.

Each shared account links its users to one of them, not to each other, so an account
with very many users adds one link a user.  Transactions are reduced to distinct
(account, member) pairs before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.components import connected_components
from memberlens.session import materialize


def account_users(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct (AccountID, MemberID): owners, and members with a transaction on a known account."""
    owned = accounts.select("AccountID", "MemberID")
    used = transactions.select("AccountID", "MemberID").distinct().join(accounts.select("AccountID"), "AccountID", "left_semi")
    return owned.unionByName(used).dropna().distinct()


def shared_account_groups(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per member: ``group_id`` (the group's smallest MemberID), ``group_size`` and ``shared_accounts``.

    ``shared_accounts`` counts the accounts that at least two members of the group use.
    Every member named in either table has a row; one who shares nothing is a group of one.
    """
    users = materialize(account_users(accounts, transactions))
    shared = users.groupBy("AccountID").agg(F.min("MemberID").alias("first_user"), F.count(F.lit(1)).alias("users")).where("users > 1")
    shared = materialize(shared.select("AccountID", "first_user"))
    links = users.join(shared, "AccountID").select(F.col("MemberID").alias("a"), F.col("first_user").alias("b")).distinct()
    groups = materialize(connected_components(links).select(F.col("node").alias("MemberID"), F.col("component").alias("group_id")))

    everyone = accounts.select("MemberID").unionByName(transactions.select("MemberID")).dropna().distinct()
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    counts = shared.join(groups, shared["first_user"] == groups["MemberID"]).groupBy("group_id").agg(F.count(F.lit(1)).alias("shared_accounts"))
    grouped = everyone.join(groups, "MemberID", "left").join(sizes.join(counts, "group_id"), "group_id", "left")
    return grouped.select(
        "MemberID",
        F.coalesce("group_id", "MemberID").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("shared_accounts", F.lit(0)).cast("long").alias("shared_accounts"),
    )
