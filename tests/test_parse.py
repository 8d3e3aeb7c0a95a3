"""Text-feed parsing compared with a plain-Python parser of the same formats."""

import re
import tempfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.operators.raw_feed import parse_transactions, read_accepted, with_reject_reason
from memberlens.schemas import TRANSACTION_FEED_TEXT
from tests.conftest import data_dir

TS = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?")


def py_strip(text):
    return None if text is None else text.strip()


def py_long(text):
    t = py_strip(text)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def py_timestamp(text):
    t = py_strip(text)
    m = TS.fullmatch(t) if t is not None else None
    if not m or not t.isascii():
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        value = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                         int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        value -= sign * timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return value


def py_decimal(text):
    t = py_strip(text)
    if t is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 13 else None


def py_flag(text):
    t = py_strip(text)
    t = t.lower() if t is not None else None
    return True if t in ("1", "true") else False if t in ("0", "false") else None


def py_row(r):
    return (py_long(r[0]), py_long(r[1]), py_long(r[2]), py_timestamp(r[3]), r[4], py_decimal(r[5]),
            py_decimal(r[6]), r[7], py_flag(r[8]), r[9])


def spark_rows(df):
    out = []
    for r in df.collect():
        values = list(r)
        if values[3] is not None:
            values[3] = values[3].replace(tzinfo=None)
        out.append(tuple(values))
    return out


# Made-up raw values, odd on purpose.
EDGE = [
    (" 42 ", "+7", "-3", "2024-01-05T08:00:00Z", "POS ", "1,234.50", "$5", "memo", " TRUE ", "p"),
    ("9223372036854775808", "x", "", "2024-02-30", None, "NaN", "1e3", None, "yes", "p"),
    ("1.0", "12", "12", "2024-01-05 08:00:00.5+02:00", "ACH", "-2.345", "  .5 ", "a,b", "0", "p"),
    ("12", "12", "12", "01/05/2024", "ACH", "2.345", "1E-3", "x", "False", "p"),
    ("12", "12", "12", "2024-01-05T23:59:59.1234567", "ACH", "1e20", "-0.005", "x", "f", "p"),
    ("12", "12", "12", "2024-01-05", "ACH", "12e-1", "+.25", "x", "1", "p"),
    ("12", "12", "12", "  2024-01-05T01:02:03-05:30\t", "ACH", "00012.10", "1.", "x", None, "p"),
]


def test_edge_values_parse_like_the_plain_parser(spark):
    df = spark.createDataFrame(EDGE, TRANSACTION_FEED_TEXT)
    assert spark_rows(parse_transactions(df)) == [py_row(r) for r in EDGE]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_parses_like_the_plain_parser(spark, scale):
    folder = data_dir(scale)
    raw = spark.read.parquet(f"{folder}/txn_feed_text.parquet")
    expected = sorted((py_row(tuple(r)) for r in raw.collect()), key=repr)
    got = sorted(spark_rows(jobs.parse_raw_transactions(spark, folder)), key=repr)
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_name_the_first_failed_field(spark, scale):
    folder = data_dir(scale)
    raw = [tuple(r) for r in spark.read.parquet(f"{folder}/txn_feed_text.parquet").collect()]
    expected = []
    for r in raw:
        parsed = py_row(r)
        for index, label in [(0, "transaction_id"), (1, "account_id"), (2, "member_id"), (3, "transaction_date"), (5, "amount")]:
            if parsed[index] is None:
                expected.append((r[0], label))
                break
    out_dir = tempfile.mkdtemp(prefix="memberlens-quarantine-") + "/q"
    got = [tuple(x) for x in jobs.raw_transaction_rejects(spark, folder, out_dir=out_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    accepted = read_accepted(spark, out_dir)
    assert accepted.count() + len(got) == len(raw)
    assert accepted.where(F.col("TransactionID").isNull() | F.col("Amount").isNull()).count() == 0
    tagged = with_reject_reason(spark.read.parquet(f"{folder}/txn_feed_text.parquet"))
    assert tagged.where(F.col("reason").isNull()).count() == accepted.count()
