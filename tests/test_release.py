"""Anonymous features against a plain version of the levels, member by member."""

from collections import Counter
from datetime import date
from math import floor

import pytest

from memberlens import jobs
from memberlens.config import FEATURE_COLUMNS
from memberlens.operators.release import anonymous_features
from tests.conftest import data_dir


def plain_release(members, k):
    """(area, born) of each member id in ``members``: id -> (postcode, state, date of birth)."""
    waiting, told = dict(members), {}
    levels = [
        lambda code, state, birth: code is not None and birth and (code, str(birth.year)),
        lambda code, state, birth: code is not None and birth and (code[:3], f"{birth.year // 10}0s"),
        lambda code, state, birth: state is not None and birth and (state, f"{birth.year // 10}0s"),
        lambda code, state, birth: state is not None and (state, None),
        lambda code, state, birth: (None, None),
    ]
    for level in levels:
        groups = {member: level(*details) for member, details in waiting.items()}
        sizes = Counter(group for group in groups.values() if group)
        told.update({member: group for member, group in groups.items() if group and sizes[group] >= k})
        waiting = {member: details for member, details in waiting.items() if member not in told}
    return told


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_of_the_source_tables(spark, scale, tmp_path):
    folder = data_dir(scale)
    released = jobs.anonymous_feature_release(spark, folder, out_dir=str(tmp_path / "release"))
    assert released.columns == ["area", "born", *FEATURE_COLUMNS, "feature_date"]
    assert spark.read.parquet(str(tmp_path / "release")).columns == released.columns

    built = {row["MemberID"]: row for row in jobs.member_feature_build(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/members_raw.parquet").select("MemberID", "ZipCode", "StateCode", "DateOfBirth").collect()
    told = plain_release({row[0]: tuple(row[1:]) for row in rows if row[0] in built}, 10)
    expected = Counter()
    for member, group in told.items():
        tenure, *others = (built[member][name] for name in [*FEATURE_COLUMNS, "feature_date"])
        expected[(*group, None if tenure is None else float(floor(tenure)), *others)] += 1
    found = [tuple(row) for row in released.collect()]
    assert Counter(found) == expected
    assert min(Counter(row[:2] for row in found).values(), default=10) >= 10


def test_levels_and_a_remainder_that_is_too_small(spark):
    # Made-up members: (count, postcode, state, date of birth, the group they end in).
    cases = [
        (3, "45011", "OH", date(1987, 5, 1), ("45011", "1987")),
        (2, "45012", "OH", date(1981, 5, 1), ("450", "1980s")),
        (1, "45099", "OH", date(1989, 5, 1), ("450", "1980s")),
        (1, None, "OH", date(1955, 1, 1), ("OH", "1950s")),
        (2, "41000", "OH", date(1951, 1, 1), ("OH", "1950s")),
        (3, "41000", "KY", None, ("KY", None)),
        (2, None, None, None, None),
    ]
    details = [(code, state, birth, group) for count, code, state, birth, group in cases for _ in range(count)]
    members = spark.createDataFrame([(n, *row[:3]) for n, row in enumerate(details)], "MemberID long, ZipCode string, StateCode string, DateOfBirth date")
    columns = ", ".join(f"{name} {'boolean' if name == 'has_direct_deposit' else 'double'}" for name in FEATURE_COLUMNS)
    blank = [None] * (len(FEATURE_COLUMNS) - 1)
    features = spark.createDataFrame([(n, 2.9, *blank, "2024-01-31") for n in range(len(details))], f"MemberID long, {columns}, feature_date string")
    found = anonymous_features(features.unionByName(features), members.unionByName(members), 3).collect()
    assert Counter((row.area, row.born) for row in found) == Counter(row[3] for row in details if row[3])
    assert {row.tenure_years for row in found} == {2.0}
    assert anonymous_features(features.limit(0), members, 3).count() == 0
