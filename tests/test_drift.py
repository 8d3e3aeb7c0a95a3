"""Version drift compared with a plain-Python computation."""

from collections import defaultdict

import pytest

from memberlens import jobs
from memberlens.config import FEATURE_COLUMNS
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_matches_a_plain_computation(spark, scale):
    folder = data_dir(scale)
    rows = spark.read.parquet(folder + "/feature_versions.parquet").collect()
    by_date = defaultdict(list)
    for r in rows:
        by_date[r["feature_date"]].append(r)
    got = {(r["feature_date"], r["column_name"]): r for r in jobs.feature_version_drift(spark, folder).collect()}
    dates = sorted(by_date)
    assert len(got) == len(dates) * len(FEATURE_COLUMNS)
    for i, day in enumerate(dates):
        for column in FEATURE_COLUMNS:
            values = [float(r[column]) for r in by_date[day] if r[column] is not None]
            row = got[(day, column)]
            assert row["rows"] == len(by_date[day])
            assert row["null_count"] == len(by_date[day]) - len(values)
            mean = sum(values) / len(values) if values else None
            assert row["mean"] == pytest.approx(mean)
            if values:
                ordered = sorted(values)
                positions = [k + 1 for k, v in enumerate(ordered) if v == row["median_approx"]]
                assert any(abs(p - len(ordered) / 2) <= 0.01 * len(ordered) + 1 for p in positions)
            previous = got.get((dates[i - 1], column)) if i else None
            assert row["previous_feature_date"] == (dates[i - 1] if i else None)
            if previous is not None and mean is not None and previous["mean"] is not None:
                assert row["mean_change"] == pytest.approx(mean - previous["mean"])
                assert row["null_count_change"] == row["null_count"] - previous["null_count"]
