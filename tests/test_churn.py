"""Churn scores: range, one row per member, and held-out labels never used."""

import pytest
from pyspark.sql import functions as F

from memberlens.operators.churn import churn_scores
from memberlens.plans.member_features import build_member_features
from memberlens.sources.tables import read_table
from tests.conftest import data_dir


def test_held_out_labels_do_not_change_any_score(spark):
    folder = data_dir("sf0.01")
    tables = [read_table(spark, folder, t) for t in ("members_raw", "accounts_raw", "txns_raw", "logins_raw")]
    features = build_member_features(*tables).features
    outcomes = read_table(spark, folder, "member_outcomes")
    holdout = F.pmod(F.col("MemberID"), F.lit(5)) == 0
    scores = {r[0]: r[1] for r in churn_scores(features, outcomes, holdout).collect()}
    flipped = outcomes.withColumn("Churned", F.when(holdout, ~F.col("Churned")).otherwise(F.col("Churned")))
    rescored = {r[0]: r[1] for r in churn_scores(features, flipped, holdout).collect()}
    assert scores == rescored
    assert set(scores) == {r[0] for r in features.select("MemberID").distinct().collect()}
    assert all(0.0 <= s <= 1.0 for s in scores.values())


def py_auc(pairs):
    positives = [s for s, label in pairs if label]
    negatives = [s for s, label in pairs if not label]
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    return wins / (len(positives) * len(negatives))


def test_holdout_report_matches_a_plain_computation(spark):
    from memberlens import jobs

    folder = data_dir("sf0.1")
    report = {r["segment"]: r for r in jobs.churn_holdout_report(spark, folder).collect()}
    features = build_member_features(
        *[read_table(spark, folder, t) for t in ("members_raw", "accounts_raw", "txns_raw", "logins_raw")]
    ).features
    outcomes = read_table(spark, folder, "member_outcomes")
    holdout = F.pmod(F.col("MemberID"), F.lit(5)) == 0
    scores = churn_scores(features, outcomes, holdout)
    held = scores.join(outcomes, "MemberID").where(holdout).select("churn_score", "Churned").collect()
    assert report["all"]["members"] == len(held)
    assert report["all"]["churned"] == sum(1 for r in held if r[1])
    assert report["all"]["auc"] == pytest.approx(py_auc([(r[0], r[1]) for r in held]), abs=1e-9)
    assert report["all"]["auc"] >= 0.6
    groups = [r for name, r in report.items() if name != "all"]
    assert sum(r["members"] for r in groups) == len(held)
    for r in groups:
        assert r["churn_rate"] == pytest.approx(r["churned"] / r["members"])
