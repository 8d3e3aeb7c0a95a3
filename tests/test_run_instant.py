"""Jobs follow the run instant they are given."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.functions import as_of_instant
from tests.conftest import data_dir


def test_as_of_forms_are_equivalent():
    expected = datetime(2024, 1, 15, 2, 0, tzinfo=timezone.utc)
    assert as_of_instant("2024-01-15T02:00:00Z") == expected
    assert as_of_instant("2024-01-15 02:00:00") == expected
    assert as_of_instant(datetime(2024, 1, 14, 21, 0, tzinfo=timezone(timedelta(hours=-5)))) == expected


def test_stamps_and_windows_follow_the_run_instant(spark):
    folder = data_dir("sf0.01")
    as_of = "2024-01-15T06:30:00Z"
    features = jobs.member_feature_build(spark, folder, as_of=as_of)
    stamps = [tuple(r) for r in features.select("feature_date", "pulled_at").distinct().collect()]
    assert stamps == [("2024-01-15", "2024-01-15T06:30:00.000000+00:00")]
    extract = jobs.extract_transactions_90d(spark, folder, as_of=as_of)
    earliest = extract.agg(F.min("TransactionDate")).first()[0]
    assert earliest >= datetime(2023, 10, 17)  # midnight of 2024-01-15 minus 90 days
    raw = spark.read.parquet(folder + "/txns_raw.parquet")
    expected = raw.where(
        (F.col("TransactionDate") >= F.lit(datetime(2023, 10, 17, tzinfo=timezone.utc))) & ~F.col("IsReversed")
    ).count()
    assert extract.count() <= expected
