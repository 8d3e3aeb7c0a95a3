"""Features built from the saved snapshots of a run."""

import os
import tempfile

import pytest

from memberlens.plans.member_features import build_from_extracts, build_member_features
from memberlens.plans.nightly import SNAPSHOT_SCHEMAS, staged_extracts, write_raw_snapshots
from memberlens.session import materialize, run_folder, temporary_stages
from memberlens.sources.snapshots import read_snapshot
from tests import fixtures


@pytest.mark.parametrize("long_window", [True, False])
def test_saved_snapshots_give_the_features_of_the_source_tables(spark, long_window):
    sources = fixtures.members(spark), fixtures.accounts(spark), fixtures.transactions(spark)
    logins = fixtures.logins(spark)
    with temporary_stages(spark):
        paths = write_raw_snapshots(staged_extracts(*sources, fixtures.AS_OF), fixtures.AS_OF, tempfile.mkdtemp())
    saved = {name: read_snapshot(spark, path, SNAPSHOT_SCHEMAS[name]) for name, path in paths.items()}
    built = build_from_extracts(
        saved["members"],
        saved["accounts"],
        saved["transactions_90d"],
        saved["transactions_180d"] if long_window else None,
        logins,
        as_of=fixtures.AS_OF,
    )
    expected = build_member_features(*sources, logins, as_of=fixtures.AS_OF, long_window=long_window)
    assert sorted(map(str, built.features.collect())) == sorted(map(str, expected.features.collect()))


def test_staged_tables_are_deleted_at_the_end_of_their_block(spark):
    kept = materialize(spark.range(3))
    with temporary_stages(spark):
        staged = materialize(spark.range(5))
        files = [name.removeprefix("file:") for name in staged.inputFiles()]
        assert staged.count() == 5 and all(os.path.exists(name) for name in files)
    assert files and not any(os.path.exists(name) for name in files)
    assert kept.count() == 3 and run_folder(spark, "stage") != run_folder(spark, "stage")
