"""Member segments: ranks against a plain version, and the division against many k-means runs of its own."""

import numpy as np
import pytest

from memberlens import jobs
from memberlens.config import FEATURE_COLUMNS
from memberlens.operators.segments import feature_ranks, member_segments
from tests.conftest import data_dir


def plain_ranks(columns):
    kept = [np.array(column, dtype=float) for column in columns if None not in column]
    return np.array([[((column < value).sum() + (column == value).sum() / 2) / len(column) for value in column] for column in kept]).T


def settle(points, centres):
    while True:
        label = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.array([points[label == n].mean(axis=0) if (label == n).any() else centres[n] for n in range(len(centres))])
        if np.allclose(moved, centres, atol=1e-12):
            return ((points - centres[label]) ** 2).sum()
        centres = moved


def test_segments_of_the_source_tables(spark, tmp_path):
    folder = data_dir("sf0.01")
    found = {row.MemberID: row.segment for row in jobs.member_segments(spark, folder, out_dir=str(tmp_path / "profile")).collect()}
    features = jobs.member_feature_build(spark, folder).dropDuplicates(["MemberID"]).orderBy("MemberID")
    rows = features.collect()
    points = plain_ranks([[row[name] for row in rows] for name in FEATURE_COLUMNS])
    ranks = {row.MemberID: row.ranks for row in feature_ranks(features).collect()}
    assert np.allclose([ranks[row.MemberID] for row in rows], points) and found.keys() == ranks.keys()

    label = np.array([found[row.MemberID] for row in rows])
    sizes = np.bincount(label)[1:]
    assert len(sizes) == 6 and sizes.min() > 0 and (np.diff(sizes) <= 0).all()
    centres = np.array([points[label == n].mean(axis=0) for n in range(1, 7)])
    distance = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    own = distance[np.arange(len(label)), label - 1]
    assert (own <= 1.01 * distance.min(axis=1)).all()
    chance = np.random.default_rng(1)
    best = min(settle(points, points[chance.choice(len(points), 6, replace=False)]) for _ in range(100))
    assert (own**2).sum() <= 1.05 * best

    profile = {row.segment: row for row in spark.read.parquet(str(tmp_path / "profile")).collect()}
    assert [profile[n].members for n in range(1, 7)] == list(sizes)
    assert profile[1].tenure_years == pytest.approx(np.mean([row.tenure_years for row in rows if found[row.MemberID] == 1]))


def test_few_distinct_members_and_none(spark):
    columns = ", ".join(f"{name} {'boolean' if name == 'has_direct_deposit' else 'double'}" for name in FEATURE_COLUMNS)
    kinds = [1.0] * 5 + [2.0] * 3 + [9.0] * 2
    rows = [(n, *(value > 1 if name == "has_direct_deposit" else None if name == "login_freq_90d" else value for name in FEATURE_COLUMNS)) for n, value in enumerate(kinds)]
    features = spark.createDataFrame(rows, f"MemberID long, {columns}")
    found = dict(map(tuple, member_segments(features.unionByName(features), starts=2).collect()))
    assert [found[n] for n in range(10)] == [1] * 5 + [2] * 3 + [3] * 2
    assert member_segments(features.limit(0)).count() == 0
