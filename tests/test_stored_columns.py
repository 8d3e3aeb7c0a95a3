"""Tables and stores keep the columns they have: none is added, none is lost."""

import tempfile

from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.functions import as_of_instant
from memberlens.operators.features import is_direct_deposit
from memberlens.sources.feature_store import FeatureStore
from tests.conftest import data_dir

SF = data_dir("sf0.001")


def _changed_versions(spark) -> str:
    """A copy of the feature versions without one column and with a score out of range."""
    folder = tempfile.mkdtemp(prefix="memberlens-columns-")
    versions = spark.read.parquet(f"{SF}/feature_versions.parquet").drop("tenure_years").withColumn("churn_score", F.lit(7.0))
    versions.write.parquet(f"{folder}/feature_versions.parquet")
    return folder


def test_missing_column_is_an_error_and_extra_column_is_checked(spark):
    report = jobs.validate_feature_versions(spark, _changed_versions(spark)).collect()
    statuses = {(row["check"], row["status"]) for row in report}
    assert ("tenure_min", "ERROR") in statuses and ("churn_score_range", "FAIL") in statuses


def test_store_keeps_extra_columns_and_live_versions(spark):
    root = tempfile.mkdtemp(prefix="memberlens-store-")
    jobs.feature_store_publish(spark, SF, "2024-01-30T02:00:00Z", store_root=root)
    store = FeatureStore(spark, root)
    before = sorted(store.version("2024-01-30").collect(), key=str)
    scored = store.version("2024-01-30").withColumn("churn_score", F.lit(0.5))
    store.publish(scored, "2024-02-01")
    assert store.version("2024-02-01").select("churn_score").distinct().collect() == [(0.5,)]
    jobs.latest_rebuild(spark, SF, store_root=root)
    again = store.version("2024-01-30").drop("churn_score").collect()
    assert sorted(again, key=str) == before


def test_ach_credit_without_description_is_a_direct_deposit(spark):
    as_of = as_of_instant(None)
    columns = "ChannelCode string, Amount double, Description string, TransactionDate timestamp"
    rows = spark.createDataFrame([("ACH", 10.0, None, as_of), ("POS", 10.0, None, as_of)], columns)
    assert [row[0] for row in rows.select(is_direct_deposit(as_of)).collect()] == [True, False]
