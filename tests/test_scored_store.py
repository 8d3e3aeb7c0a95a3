"""Publishing scored features, and builds from a text snapshot."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.functions import as_of_instant
from memberlens.operators.features import account_openings, member_activity, whole_extract_activity
from memberlens.operators.quality import validate_features
from memberlens.sources.feature_store import FeatureStore
from tests.conftest import data_dir
from tests.fixtures import ts


def test_scores_are_published_checked_and_listed(spark):
    root = tempfile.mkdtemp(prefix="memberlens-scored-")
    jobs.feature_store_publish(spark, data_dir("sf0.01"), "2024-01-31T02:00:00Z", store_root=root)
    stored = jobs.scored_feature_publish(spark, data_dir("sf0.01"), store_root=root)
    store = FeatureStore(spark, root)
    assert stored.columns[-1] == "churn_score"
    scored = stored.where("feature_date = '2024-01-31'")
    assert scored.where("churn_score is null or churn_score < 0 or churn_score > 1").count() == 0
    assert stored.where("feature_date <> '2024-01-31' and churn_score is not null").count() == 0
    assert sorted(map(str, store.latest().collect())) == sorted(map(str, scored.collect()))
    status = {day: validate_features(store.version(day)).where("check = 'churn_score_range'").first()["status"] for day in ("2024-01-30", "2024-01-31")}
    assert status == {"2024-01-30": "SKIP", "2024-01-31": "PASS"}
    listed = {row["feature_date"]: row["feature_columns"].endswith(", churn_score") for row in store.summary().collect()}
    assert listed == {"2024-01-28": False, "2024-01-29": False, "2024-01-30": False, "2024-01-31": True}
    with pytest.raises(ValueError):
        store.publish(scored.limit(0))


def test_summary_lists_the_columns_that_a_version_has(spark):
    store = FeatureStore(spark, tempfile.mkdtemp(prefix="memberlens-columns-"))
    versions = spark.read.parquet(f"{data_dir('sf0.001')}/feature_versions.parquet")
    store.seed(versions.drop("tenure_years"))
    assert not any("tenure_years" in row["feature_columns"] for row in store.summary().collect())
    assert store.versions().where(F.col("tenure_years").isNotNull()).count() == 0


def test_a_text_snapshot_counts_whole_with_rows_that_lack_a_date_last(spark):
    columns = "TransactionID long, AccountID long, MemberID long, TransactionDate timestamp, ChannelCode string, Amount decimal(15,2), RunningBalance decimal(15,2), Description string, IsReversed boolean"
    old, new = ts("2019-01-01 00:00:00"), ts("2024-01-30 00:00:00")
    # Made-up rows: an old one, a reversed one, ties on date and id, and rows without date, id, member or account.
    rows = [
        (1, 10, 1, old, "ACH", Decimal("5.00"), Decimal("100.00"), "NSF fee", True),
        (2, 10, 1, None, "BR", Decimal("7.00"), Decimal("1.00"), "NSF fee", False),
        (3, 11, 1, new, "POS", Decimal("-4.00"), Decimal("60.00"), None, None),
        (3, 11, 2, new, "POS", Decimal("-6.00"), Decimal("50.00"), None, None),
        (None, 11, 2, new, "POS", Decimal("-9.00"), Decimal("1.00"), None, None),
        (4, 12, None, None, "BR", Decimal("2.00"), None, None, None),
        (5, None, 3, new, "BR", Decimal("2.00"), Decimal("9.00"), "payroll", None),
    ]
    pairs = whole_extract_activity(spark.createDataFrame(rows, columns), as_of_instant(None))
    openings = {row["AccountID"]: row["opening_balance"] for row in account_openings(pairs).collect()}
    assert openings == {10: Decimal("95.00"), 11: Decimal("56.00"), 12: None}
    activity = {row["MemberID"]: row.asDict() for row in member_activity(pairs).collect()}
    assert activity[1]["has_direct_deposit"] and activity[1]["nsf_short"] == 2 and activity[1]["debit_swipe_delta"] == 1
    assert activity[2]["debit_swipe_delta"] == 2 and activity[3]["has_direct_deposit"]
