"""Streaming tables: arrival in several files, late rows, later repeats, restart."""

import tempfile

from pyspark.sql import functions as F

from memberlens import schemas
from memberlens.streaming.activity import (
    activity_table,
    daily_login_counts,
    daily_member_activity,
    login_table,
    start_activity_stream,
    start_login_stream,
)
from tests.conftest import data_dir


def _land(df, folder: str, parts: int) -> list:
    """Split rows (in stored order) into ``parts`` chunks; return them as DataFrames."""
    ordered = df.withColumn("__pos", F.monotonically_increasing_id())
    bounds = ordered.agg(F.min("__pos"), F.max("__pos")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    return [
        ordered.where((F.col("__pos") >= bounds[0] + i * step) & (F.col("__pos") < bounds[0] + (i + 1) * step)).drop("__pos")
        for i in range(parts)
    ]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_activity_stream_survives_a_restart_and_counts_each_transaction_once(spark):
    txns = spark.read.schema(schemas.TRANSACTIONS).parquet(data_dir("odd") + "/txns_raw.parquet")
    root = tempfile.mkdtemp(prefix="memberlens-stream-")
    landing, table, checkpoint = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    chunks = _land(txns, landing, 4)
    # Repeated copies arrive again in a later file.
    chunks.append(txns.limit(200))
    for i, chunk in enumerate(chunks[:3]):
        chunk.coalesce(1).write.mode("append").parquet(landing)
    start_activity_stream(spark, landing, table, checkpoint).awaitTermination()  # first run, then a stop
    for chunk in chunks[3:]:
        chunk.coalesce(1).write.mode("append").parquet(landing)
    start_activity_stream(spark, landing, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert _sorted(activity_table(table).read(spark)) == _sorted(daily_member_activity(txns))


def test_login_stream_matches_a_batch_count(spark):
    logins = spark.read.schema(schemas.LOGINS).parquet(data_dir("odd") + "/logins_raw.parquet")
    root = tempfile.mkdtemp(prefix="memberlens-stream-")
    for chunk in _land(logins, f"{root}/landing", 3):
        chunk.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    start_login_stream(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", max_files_per_trigger=1).awaitTermination()
    expected = daily_login_counts(logins)
    assert _sorted(login_table(f"{root}/table").read(spark)) == _sorted(expected)


def _transaction(spark, *rows):
    """Made-up transactions of members 1 and 2: (id, member, time, amount, description)."""
    names = ["TransactionID", "MemberID", "TransactionDate", "Amount", "Description"]
    fields = {f.name: f.dataType for f in schemas.TRANSACTIONS}
    known = spark.createDataFrame(rows, "id long, member long, time string, amount string, description string").toDF(*names)
    return known.select(*[(F.col(n) if n in names else F.lit(None)).cast(t).alias(n) for n, t in fields.items()]).coalesce(1)


def test_activity_table_has_the_expected_totals_after_late_rows_and_repeats(spark):
    root = tempfile.mkdtemp(prefix="memberlens-stream-")
    landing, table, checkpoint = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    files = [
        [(1, 1, "2024-01-01 10:00:00", "10.50", "Payroll"), (2, 1, "2024-01-01 23:59:59", "-4.25", "NSF FEE")],
        [(3, 2, "2024-01-02 00:00:00", "-1.00", None), (1, 1, "2024-01-01 10:00:00", "10.50", "Payroll")],
        [(4, 1, "2024-01-01 08:00:00", "2.00", "Refund"), (5, None, "2024-01-02 08:00:00", None, "Unknown")],
        [(6, None, "2024-01-02 09:00:00", "3.00", "Unknown"), (7, 1, None, "9.00", "No date")],
    ]
    for rows in files:
        _transaction(spark, *rows).write.mode("append").parquet(landing)
        start_activity_stream(spark, landing, table, checkpoint).awaitTermination()
    expected = {
        (1, "2024-01-01", 3, "12.50", "-4.25", 1),
        (2, "2024-01-02", 1, "0.00", "-1.00", 0),
        (None, "2024-01-02", 2, "3.00", "0.00", 0),
    }

    def stored():
        rows = activity_table(table).read(spark).collect()
        found = {(r.MemberID, str(r.txn_date), r.txn_count, str(r.credit_total), str(r.debit_total), r.nsf_count) for r in rows}
        assert len(found) == len(rows)
        return found

    assert stored() == expected
    activity_table(table).merge(spark)
    assert stored() == expected
    activity_table(table).merge(spark)
    assert stored() == expected


def test_a_replayed_batch_replaces_what_a_stopped_write_left(spark):
    path = f"{tempfile.mkdtemp(prefix='memberlens-stream-')}/table"
    table = login_table(path)
    days = "MemberID long, login_date string, logins long, devices long"
    table(spark.createDataFrame([(1, "2024-01-01", 1, 1), (2, "2024-01-01", 5, 2)], days), 0)
    # What a write that was stopped half-way may leave: some rows, and a row the replay doesn't give.
    table(spark.createDataFrame([(1, "2024-01-01", 2, 1), (9, "2024-01-01", 1, 1)], days), 1)
    table(spark.createDataFrame([(1, "2024-01-01", 2, 1), (3, "2024-01-01", 4, 1)], days), 1)
    assert {(r.MemberID, r.logins) for r in table.read(spark).collect()} == {(1, 2), (2, 5), (3, 4)}


def test_login_table_counts_repeats_and_distinct_devices(spark):
    root = tempfile.mkdtemp(prefix="memberlens-stream-")
    fields = {f.name: f.dataType for f in schemas.LOGINS}
    names = ["MemberID", "LoginDate", "DeviceType"]
    for rows in ([(1, "2024-01-01 01:00:00", "ios"), (1, "2024-01-01 01:00:00", "ios")], [(1, "2024-01-01 02:00:00", None), (1, "2024-01-01 03:00:00", "web")]):
        made_up = spark.createDataFrame(rows, "m long, t string, d string").toDF(*names)
        made_up = made_up.select(*[(F.col(n) if n in names else F.lit(None)).cast(t).alias(n) for n, t in fields.items()])
        made_up.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        start_login_stream(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint").awaitTermination()
    assert [(r.logins, r.devices) for r in login_table(f"{root}/table").read(spark).collect()] == [(4, 2)]
