"""Groups of members who share accounts, against a plain union of sets."""

import pytest
from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.operators.households import shared_account_groups
from tests.conftest import data_dir


def plain_groups(accounts, transactions):
    known = {account for account, _ in accounts}
    users = {}
    for account, member in [*accounts, *(row for row in transactions if row[0] in known)]:
        if account is not None and member is not None:
            users.setdefault(account, set()).add(member)
    group = {member: {member} for _, member in [*accounts, *transactions] if member is not None}
    for members in users.values():
        joined = set().union(*(group[member] for member in members))
        group.update(dict.fromkeys(joined, joined))
    shared = {}
    for members in users.values():
        if len(members) > 1:
            first = min(group[min(members)])
            shared[first] = shared.get(first, 0) + 1
    return {(member, min(joined), len(joined), shared.get(min(joined), 0)) for member, joined in group.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_of_the_source_tables(spark, scale):
    folder = data_dir(scale)
    tables = [spark.read.parquet(f"{folder}/{name}.parquet").select("AccountID", "MemberID").collect() for name in ("accounts_raw", "txns_raw")]
    found = [tuple(row) for row in jobs.shared_account_groups(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_groups(*([tuple(row) for row in rows] for rows in tables))


def test_a_long_chain_and_a_crowded_account_are_one_group_each(spark):
    chain = spark.range(200).select(F.col("id").alias("AccountID"), F.col("id").alias("MemberID"))
    steps = spark.range(199).select((F.col("id") + 1).alias("AccountID"), F.col("id").alias("MemberID"))
    crowd = spark.range(3000).select(F.lit(900).cast("long").alias("AccountID"), (F.col("id") + 1000).alias("MemberID"))
    accounts = chain.unionByName(spark.createDataFrame([(900, None), (901, None)], "AccountID long, MemberID long"))
    found = shared_account_groups(accounts, steps.unionByName(crowd)).groupBy("group_id", "group_size", "shared_accounts").count().collect()
    assert sorted(map(tuple, found)) == [(0, 200, 199, 200), (1000, 3000, 1, 3000)]
