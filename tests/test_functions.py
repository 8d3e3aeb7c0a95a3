"""Column functions against their definitions, on generated values."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from memberlens.functions import elapsed_days, order_key, utc_date

instants = st.datetimes(min_value=datetime(1900, 1, 1), max_value=datetime(2200, 1, 1)).map(
    lambda d: d.replace(tzinfo=timezone.utc)
)
ids = st.integers(min_value=-(2**63), max_value=2**63 - 1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(instants, ids), min_size=2, max_size=40))
def test_order_key_sorts_like_the_pair(spark, rows):
    df = spark.createDataFrame(rows, "ts timestamp, id long")
    got = [(r["ts"], r["id"]) for r in df.orderBy(order_key(F.col("ts"), F.col("id"))).collect()]
    expected = sorted((ts.replace(tzinfo=None), i) for ts, i in rows)
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(instants, instants), min_size=1, max_size=40))
def test_elapsed_days_floors_whole_days(spark, rows):
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    got = [r[0] for r in df.select(elapsed_days(F.col("a"), F.col("b"))).collect()]
    assert got == [(a - b) // timedelta(days=1) for a, b in rows]


@settings(max_examples=5, deadline=None)
@given(st.lists(instants, min_size=1, max_size=40))
def test_utc_date_ignores_the_session_time_zone(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = [r[0] for r in df.select(utc_date(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [v.date() for v in values]
