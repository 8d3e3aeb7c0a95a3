"""Features of past runs from change histories, against one direct build per run."""

from datetime import date, datetime, time, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.functions import as_of_instant
from memberlens.plans.backfill import backfill_from_changes, run_instants, states_by_run
from memberlens.plans.member_features import build_member_features
from memberlens.sources.tables import read_table
from tests.compare import as_bag
from tests.conftest import data_dir


def last_state(changes, key, like, at):
    """The table as it stood at one instant, with the columns of ``like``."""
    newest = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("ChangedAt"), F.desc("ChangeID")))
    states = changes.where(F.col("ChangedAt") <= F.lit(at)).withColumn("n", newest).where("n = 1")
    return states.select(*(F.col(f.name) if f.name in states.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields))


def direct_build(spark, folder, at, with_logins):
    names = ("member_changes", "members_raw", "account_changes", "accounts_raw", "txns_raw", "login_loads")
    member_changes, members, account_changes, accounts, txns, logins = (read_table(spark, folder, name) for name in names)
    return build_member_features(
        last_state(member_changes, "MemberID", members, at),
        last_state(account_changes, "AccountID", accounts, at),
        txns.where(F.col("CreatedDate") <= F.lit(at)),
        logins.where(F.col("LoadedAt") <= F.lit(at)) if with_logins else None,
        as_of=at,
    ).features


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_examples_equal_a_direct_build_and_later_closures(spark, scale):
    folder = data_dir(scale)
    found = jobs.churn_training_set(spark, folder)
    changes = read_table(spark, folder, "member_changes").collect()
    expected = []
    for days in (7, 14, 21):
        at = as_of_instant(None) - timedelta(days=days)
        start, end = (moment.replace(tzinfo=None) for moment in (at, at + timedelta(days=7)))
        left = {row["MemberID"] for row in changes if row["MembershipStatus"] == "C" and start < row["ChangedAt"] <= end}
        expected += [(*row, row["MemberID"] in left) for row in direct_build(spark, folder, at, True).collect()]
    assert any(row[-1] for row in expected)
    assert as_bag(tuple(row) for row in found.collect()) == as_bag(expected)


def test_backfill_from_changes_equals_a_direct_build_per_day(spark):
    folder = data_dir("sf0.01")
    instants = run_instants(date(2024, 1, 20), date(2024, 1, 23), time(2, 0))
    tables = (read_table(spark, folder, name) for name in ("member_changes", "account_changes", "txns_raw"))
    found = backfill_from_changes(*tables, instants).collect()
    expected = [row for at in instants for row in direct_build(spark, folder, at, False).collect()]
    assert as_bag(tuple(row) for row in found) == as_bag(tuple(row) for row in expected)


def test_states_follow_changes_back_and_forth_and_ties(spark):
    def at(day, hour=2):
        return datetime(2024, 1, day, hour, tzinfo=timezone.utc)

    rows = [(1, 7, at(1), "A"), (2, 7, at(3), "I"), (3, 7, at(5), "A"), (5, 7, at(6), "X"), (4, 7, at(6), "C"), (4, 7, at(6), "C"), (5, 7, at(6), "X")]
    changes = spark.createDataFrame(rows, "ChangeID long, MemberID long, ChangedAt timestamp, status string")
    found = states_by_run(changes, "MemberID", [datetime(2023, 12, 31, 2, tzinfo=timezone.utc), *(at(day) for day in range(1, 8))])
    assert [tuple(row) for row in found.orderBy("run").select("run", "status").collect()] == list(enumerate("AAIIAXX", 1))
