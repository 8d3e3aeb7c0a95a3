"""Deduplication keeps each transaction once, as it was loaded."""

import pytest

from memberlens.operators.profiling import deduplicate_transactions
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_transaction_is_kept_once(spark, scale):
    txns = spark.read.parquet(data_dir(scale) + "/txns_raw.parquet")
    loaded = {row["TransactionID"]: tuple(row) for row in txns.collect()}
    kept = [tuple(row) for row in deduplicate_transactions(txns).collect()]
    assert len(kept) == len(loaded) and set(kept) == set(loaded.values())
