"""Sinks and sources: CSV snapshots, the feature store, the date store, JDBC."""

import os
import tempfile
import uuid
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from memberlens.functions import as_of_instant
from memberlens import jobs, schemas
from memberlens.sources import snapshots
from memberlens.sources.feature_store import FeatureStore
from memberlens.sources.transaction_store import read_by_date, write_by_date
from tests.conftest import data_dir

AS_OF = datetime(2024, 1, 31, 2, 0, tzinfo=timezone.utc)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="memberlens-test-")


# Text that a naive CSV writer or reader would damage; made up for the test.
AWKWARD_TEXT = [
    None,
    "",
    " leading and trailing ",
    'a "quoted" word, and a comma',
    "two\nlines",
    "carriage\r\nreturn",
    "café naïve ÅÉ 数字",
    " no-break ",
    '""',
    "#not a comment",
    "\\N",
    "\\\\N",
    "see \\N",
]


def test_snapshot_round_trip_keeps_every_value(spark):
    schema = schemas.with_pulled_at(schemas.TRANSACTIONS)
    rows = []
    for i, text in enumerate(AWKWARD_TEXT):
        rows.append(
            (i, 10, 20, datetime(2024, 1, 5, 8, 0, 0, 123456, tzinfo=timezone.utc), None, "DEP", None, text,
             Decimal("-1234567890123.45") if i % 2 else None, Decimal("0.01"), text, None, "0000", i % 3 == 0,
             None, None, None, "007", None, datetime(2024, 1, 5, tzinfo=timezone.utc), "2024-01-31T02:00:00.000000+00:00")
        )
    df = spark.createDataFrame(rows, schema)
    path = snapshots.write_snapshot(df, snapshots.snapshot_path(scratch(), "transactions", AS_OF, 90))
    assert path.endswith("transactions_90d_20240131")
    back = snapshots.read_snapshot(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_snapshot_rewrite_replaces_the_same_day_only(spark):
    root = scratch()
    df = spark.range(3).select(F.col("id").alias("MemberID"))
    schema = df.schema
    day1 = snapshots.write_snapshot(df, snapshots.snapshot_path(root, "members", datetime(2024, 1, 30, 2, tzinfo=timezone.utc)))
    day2 = snapshots.snapshot_path(root, "members", AS_OF)
    snapshots.write_snapshot(df, day2)
    snapshots.write_snapshot(df.limit(1), day2)
    assert snapshots.read_snapshot(spark, day2, schema).count() == 1
    assert snapshots.read_snapshot(spark, day1, schema).count() == 3


def test_raw_snapshot_write_counts_match_the_extracts(spark):
    folder = data_dir("sf0.01")
    counts = {r["snapshot"]: r["row_count"] for r in jobs.raw_snapshot_write(spark, folder).collect()}
    assert counts == {
        "members": jobs.extract_members(spark, folder).count(),
        "accounts": jobs.extract_accounts(spark, folder).count(),
        "transactions_90d": jobs.extract_transactions_90d(spark, folder).count(),
        "transactions_180d": jobs.extract_transactions_180d(spark, folder).count(),
    }


def _version(spark, day: str, ids: list[int]):
    rows = [(i, 1.0, 2.0, True, None, 3.0, None, 0.0, day, f"{day}T02:00:00.000000+00:00") for i in ids]
    return spark.createDataFrame(rows, schemas.FEATURES)


def test_feature_store_publish_replaces_only_its_date(spark):
    store = FeatureStore(spark, scratch())
    store.seed(_version(spark, "2024-01-29", [1, 2]).unionByName(_version(spark, "2024-01-30", [1, 2, 3])))
    store.publish(_version(spark, "2024-01-31", [1, 2, 3, 4]))
    store.publish(_version(spark, "2024-01-31", [1, 2, 3, 4]))  # a rerun gives the same store
    counts = {r[0]: r[1] for r in store.versions().groupBy("feature_date").count().collect()}
    assert counts == {"2024-01-29": 2, "2024-01-30": 3, "2024-01-31": 4}
    assert sorted(store.latest().collect()) == sorted(store.version("2024-01-31").collect())
    assert store.versions().schema == schemas.FEATURES


def test_an_empty_version_is_refused_before_any_write(spark):
    store = FeatureStore(spark, scratch())
    store.seed(_version(spark, "2024-01-30", [1]))
    with pytest.raises(ValueError):
        store.publish(_version(spark, "2024-01-31", []))
    assert [r[0] for r in store.versions().select("feature_date").distinct().collect()] == ["2024-01-30"]


def test_latest_is_rebuilt_from_the_newest_dated_version(spark):
    store = FeatureStore(spark, scratch())
    store.seed(_version(spark, "2024-01-09", [1]).unionByName(_version(spark, "2024-01-10", [1, 2])))
    assert store.rebuild_latest() == "2024-01-10"
    assert store.latest().count() == 2
    summary = {r["feature_date"]: r for r in store.summary().collect()}
    assert summary["2024-01-10"]["rows_written"] == 2 and summary["2024-01-10"]["size_bytes"] > 0
    assert summary["2024-01-10"]["feature_columns"].startswith("tenure_years, product_count")


def test_nightly_run_is_idempotent_and_refuses_no_members(spark):
    folder = data_dir("sf0.01")
    root = scratch()
    first = jobs.nightly_feature_run(spark, folder, store_root=root)
    n = first.count()
    again = jobs.nightly_feature_run(spark, folder, store_root=root)
    assert again.count() == n
    store = FeatureStore(spark, root)
    assert store.version("2024-01-31").count() == n
    assert sorted(store.latest().collect()) == sorted(store.version("2024-01-31").collect())
    from memberlens.plans.nightly import run_nightly
    from memberlens.sources.tables import read_table

    members = read_table(spark, folder, "members_raw").limit(0)
    empty_store, empty_raw = scratch(), scratch()
    with pytest.raises(ValueError):
        run_nightly(members, read_table(spark, folder, "accounts_raw"), read_table(spark, folder, "txns_raw"),
                    FeatureStore(spark, empty_store), empty_raw, AS_OF)
    assert os.listdir(empty_store) == [] and os.listdir(empty_raw) == []


def test_date_store_prunes_and_rewrites_only_its_dates(spark):
    folder = data_dir("sf0.01")
    path = scratch() + "/by-date"
    stored = jobs.transaction_date_store(spark, folder, out_dir=path)
    total = stored.count()
    day = date(2024, 1, 5)
    one_day = read_by_date(spark, path, day, day)
    assert "PartitionFilters: [isnotnull(txn_date" in one_day._jdf.queryExecution().executedPlan().toString()
    day_rows = one_day.count()
    assert day_rows == stored.where(F.col("txn_date") == F.lit(day)).count()
    # Rewriting one day's rows leaves the other days alone.
    replacement = spark.createDataFrame(one_day.drop("txn_date").limit(1).collect(), schemas.TRANSACTIONS)
    write_by_date(replacement, path)
    assert read_by_date(spark, path, day, day).count() == 1
    assert read_by_date(spark, path).count() == total - day_rows + 1


def test_nightly_can_hold_back_latest_until_the_checks_pass(spark):
    from memberlens.plans.nightly import run_nightly
    from memberlens.sources.tables import read_table

    folder = data_dir("sf0.01")
    tables = [read_table(spark, folder, t) for t in ("members_raw", "accounts_raw", "txns_raw")]
    store = FeatureStore(spark, scratch())
    store.seed(_version(spark, "2024-01-30", [1, 2]))
    store.write_latest("2024-01-30")
    result = run_nightly(*tables, store, scratch(), AS_OF, require_valid=True,
                         snapshot_columns={"members": ["MemberID", "MembershipStatus", "pulled_at"]})
    # The sf0.01 version fails a check (a future open date), so latest keeps the old version.
    assert not result.passed and not result.latest_refreshed
    assert [r[0] for r in store.latest().select("feature_date").distinct().collect()] == ["2024-01-30"]
    assert store.version("2024-01-31").count() == result.version.count()
    assert result.summary.first()["rows_written"] == result.version.count()
    members_snapshot = snapshots.read_snapshot(
        spark, result.snapshot_paths["members"], "MemberID long, MembershipStatus string, pulled_at string")
    assert members_snapshot.columns == ["MemberID", "MembershipStatus", "pulled_at"]


def test_ordered_snapshots_follow_the_source_order(spark):
    from memberlens.plans.nightly import staged_extracts, write_raw_snapshots
    from memberlens.sources.tables import read_table

    folder = data_dir("sf0.001")
    tables = [read_table(spark, folder, t) for t in ("members_raw", "accounts_raw", "txns_raw")]
    paths = write_raw_snapshots(staged_extracts(*tables, as_of_instant(AS_OF)), AS_OF, scratch(), ordered=True)
    schema = schemas.with_pulled_at(schemas.TRANSACTIONS)
    rows = spark.read.options(**snapshots.READ_OPTIONS).schema(schema).csv(paths["transactions_180d"]).collect()
    keys = [(r["MemberID"], r["AccountID"], r["TransactionDate"], r["TransactionID"]) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_write_summary_counts_every_stored_version(spark, scale):
    folder = data_dir(scale)
    versions = spark.read.parquet(folder + "/feature_versions.parquet")
    expected = {r[0]: r[1] for r in versions.groupBy("feature_date").count().collect()}
    summary = {r["feature_date"]: r for r in jobs.feature_write_summary(spark, folder).collect()}
    assert {d: r["rows_written"] for d, r in summary.items()} == expected
    assert all(r["size_bytes"] > 0 for r in summary.values())
    assert {r["feature_columns"] for r in summary.values()} == {
        "tenure_years, product_count, has_direct_deposit, login_freq_90d, avg_balance_trend, nsf_count_6m, debit_swipe_delta"
    }
