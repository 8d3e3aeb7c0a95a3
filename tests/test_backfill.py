"""The backfill (one scan, daily partials) equals a direct build per day."""

from datetime import date, time

import pytest
from pyspark.sql import functions as F

from memberlens.plans.backfill import backfill_member_features, run_instants
from memberlens.plans.member_features import build_member_features
from memberlens.sources.tables import read_table
from tests.compare import as_bag
from tests.conftest import data_dir


@pytest.mark.parametrize("scale,run_time", [("sf0.01", time(2, 0)), ("odd", time(13, 37, 5))])
def test_backfill_equals_a_direct_build_per_day(spark, scale, run_time):
    folder = data_dir(scale)
    members, accounts, txns = [read_table(spark, folder, t) for t in ("members_raw", "accounts_raw", "txns_raw")]
    start, end = date(2024, 1, 27), date(2024, 1, 31)
    got = backfill_member_features(members, accounts, txns, start, end, run_time)
    expected = []
    for as_of in run_instants(start, end, run_time):
        # Only what existed at the run counts: transactions, members and accounts.
        seen = [table.where(F.col("CreatedDate") <= F.lit(as_of)) for table in (members, accounts, txns)]
        expected += build_member_features(*seen, None, as_of=as_of).features.collect()
    created = dict(members.select("MemberID", F.date_format("CreatedDate", "yyyy-MM-dd")).collect())
    assert all(created[row["MemberID"]] <= row["feature_date"] for row in got.select("MemberID", "feature_date").collect())
    assert as_bag(tuple(r) for r in got.collect()) == as_bag(tuple(r) for r in expected)


def test_backfill_keeps_members_and_accounts_without_a_created_date(spark):
    members, accounts, txns = [read_table(spark, data_dir("sf0.001"), t) for t in ("members_raw", "accounts_raw", "txns_raw")]
    undated = F.when(F.col("MemberID") % 3 != 0, F.col("CreatedDate"))
    members, accounts = [table.withColumn("CreatedDate", undated) for table in (members, accounts)]
    day = date(2024, 1, 31)
    (as_of,) = run_instants(day, day, time(2, 0))
    seen = [table.where(F.coalesce(F.col("CreatedDate") <= F.lit(as_of), F.lit(True))) for table in (members, accounts)]
    expected = build_member_features(*seen, txns.where(F.col("CreatedDate") <= F.lit(as_of)), None, as_of=as_of).features.collect()
    got = backfill_member_features(members, accounts, txns, day, day, time(2, 0)).collect()
    assert any(row["MemberID"] % 3 == 0 for row in got)
    assert as_bag(tuple(r) for r in got) == as_bag(tuple(r) for r in expected)
