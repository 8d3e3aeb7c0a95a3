"""Gap-free numbering, approximate medians and approximate daily counts."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.config import NUMERIC_FEATURES
from memberlens.operators.impute import exact_medians
from memberlens.operators.ordering import number_rows
from tests.conftest import data_dir


def test_numbering_is_gap_free_and_follows_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    df = df.unionByName(df.limit(50))  # repeats
    numbered = number_rows(df, [F.col("g").asc_nulls_first(), F.col("k").asc_nulls_first()], parts=6).collect()
    positions = sorted(r["position"] for r in numbered)
    assert positions == list(range(1, len(positions) + 1))
    by_position = [(r["g"], r["k"]) for r in sorted(numbered, key=lambda r: r["position"])]
    assert by_position == sorted(by_position)


def test_exact_medians_on_ties_and_even_counts(spark):
    rows = [(float(v), float(v % 3) if v % 5 else None) for v in range(1, 101)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = exact_medians(df, ["a", "b"], accuracy=50)  # a coarse bracket still gives the exact value
    b = sorted(r[1] for r in rows if r[1] is not None)
    assert got["a"] == 50.5
    assert got["b"] == (b[len(b) // 2 - 1] + b[len(b) // 2]) / 2 if len(b) % 2 == 0 else b[len(b) // 2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_medians_are_feature_values_near_the_middle(spark, scale):
    folder = data_dir(scale)
    approx = jobs.feature_medians_approx(spark, folder).first()
    before = jobs._before_fill(spark, folder, None)
    for column in NUMERIC_FEATURES:
        values = sorted(r[0] for r in before.select(column).collect() if r[0] is not None)
        if not values:
            assert approx[column] is None
            continue
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == approx[column]]
        assert positions, column
        assert any(abs(p - n / 2) <= 0.01 * n + 1 for p in positions), column


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_member_estimates_are_within_five_percent(spark, scale):
    folder = data_dir(scale)
    txns = spark.read.parquet(f"{folder}/txns_raw.parquet").where(F.col("TransactionDate").isNotNull())
    exact = {r[0]: r[1] for r in txns.groupBy(F.to_date("TransactionDate").alias("d")).agg(F.count_distinct("MemberID")).collect()}
    got = {r[0]: r[1] for r in jobs.daily_transacting_members_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, count in exact.items():
        assert abs(got[day] - count) <= max(1, 0.05 * count), day


def test_medians_equal_plain_ones_however_often_the_bracket_is_narrowed(spark):
    rows = [(float(v % 97) * 1.5 if v % 7 else None, float(v), float(v > 1500)) for v in range(1, 3001)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    expected = {name: median(r[n] for r in rows if r[n] is not None) for n, name in enumerate("abc")}
    assert expected["c"] == 0.5  # the two middle values differ
    assert exact_medians(df, ["a", "b", "c"]) == expected
    assert exact_medians(df, ["a", "b", "c"], accuracy=50, most_collected=20) == expected


def test_report_counts_and_medians_equal_plain_ones(spark):
    from memberlens.operators.impute import null_counts_and_medians

    rows = [(float(v % 11) if v % 4 else None, None if v % 9 == 0 else float(v), None) for v in range(1, 2001)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    counts, medians = null_counts_and_medians(df, ["a", "b", "c"], ["a", "b", "c"])
    assert counts == {"a": 500, "b": 222, "c": 2000}
    assert medians == {"a": median(r[0] for r in rows if r[0] is not None), "b": median(r[1] for r in rows if r[1] is not None), "c": None}
