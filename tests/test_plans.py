"""Physical plans: filters reach the scan, no Python in the hot path, raw
transactions are reduced by a hash aggregate before any shuffle, and the
member filter stays above that aggregate."""

from memberlens import jobs
from memberlens.functions import as_of_instant
from memberlens.operators.features import extracted_pairs, pair_activity
from memberlens.sources.tables import read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    """The plan tree followed by each node's full details (explain "formatted")."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_transactions_are_reduced_before_the_first_shuffle(spark):
    folder = data_dir("sf0.01")
    members = read_table(spark, folder, "members_raw")
    txns = read_table(spark, folder, "txns_raw")
    pairs = extracted_pairs(pair_activity(txns, as_of_instant(None)), members)
    pairs.collect()
    text = plan_text(pairs)
    assert "GreaterThanOrEqual(TransactionDate,2023-08-04" in text
    assert "EqualTo(IsReversed,false)" in text or "Not(EqualTo(IsReversed,true))" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "SortAggregate" not in text
    lines = text.split("\n\n")[0].splitlines()  # the tree, root first
    scan = next(i for i, line in enumerate(lines) if "Scan parquet" in line)
    above = lines[:scan]
    exchange = max(i for i, line in enumerate(above) if "Exchange" in line)
    assert any("HashAggregate" in line for line in above[exchange:]), "partial aggregate below the first exchange"
    assert not any("LeftSemi" in line for line in above[exchange:]), "member filter pushed below the aggregate"


def test_transaction_scan_reads_only_the_columns_it_needs(spark):
    folder = data_dir("sf0.01")
    txns = read_table(spark, folder, "txns_raw")
    pairs = pair_activity(txns, as_of_instant(None))
    text = plan_text(pairs)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "TransactionDate" in line]
    assert len(schemas) == 1
    assert "MerchantName" not in schemas[0] and "CheckNumber" not in schemas[0] and "PostedDate" not in schemas[0]


def test_narrow_extract_job_runs(spark):
    assert jobs.has_direct_deposit(spark, data_dir("sf0.001")).count() > 0


def test_row_level_extract_does_not_shuffle_transactions(spark):
    from memberlens.operators import extract as ex

    folder = data_dir("sf0.01")
    members = read_table(spark, folder, "members_raw")
    txns = read_table(spark, folder, "txns_raw")
    df = ex.extract_transactions(txns, members, as_of_instant(None), 180)
    df.write.format("noop").mode("overwrite").save()
    tree = plan_text(df).split("\n\n")[0]
    assert "Exchange" not in tree.replace("BroadcastExchange", "")
    assert "LeftAnti" in tree or "left_anti" in tree.lower() or "BroadcastHashJoin" in tree


def test_feature_build_has_no_global_sort(spark):
    import re

    from memberlens.plans.member_features import member_features_before_fill

    folder = data_dir("sf0.01")
    tables = [read_table(spark, folder, t) for t in ("members_raw", "accounts_raw", "txns_raw", "logins_raw")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plan as if every table were large
    try:
        df = member_features_before_fill(*tables)
        text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"Sort \[[^\]]*\], true", text), "a global sort in the feature build"
    assert "SortMergeJoin" in text
