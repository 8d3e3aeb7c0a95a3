"""Small hand-built tables (made up for the tests) covering the boundary and
null rules of the features, for a run at 2024-01-31 02:00 UTC."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from memberlens import schemas

AS_OF = datetime(2024, 1, 31, 2, 0, tzinfo=timezone.utc)


def ts(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _rows(schema, records: list[dict]) -> list[tuple]:
    names = [f.name for f in schema.fields]
    return [tuple(r.get(n) for n in names) for r in records]


def members(spark: SparkSession) -> DataFrame:
    spec = [
        (1, "2020-01-31 00:00:00", "A", 0),
        (2, "2023-01-31 12:00:00", "A", 0),
        (3, None, "A", 0),
        (4, "2024-01-31 12:00:00", "A", 0),
        (5, "2014-01-31 00:00:00", "A", 0),
        (6, "2019-01-01 00:00:00", "I", 0),
        (7, "2019-01-01 00:00:00", "A", 1),
    ]
    records = [
        {"MemberID": i, "MemberNumber": f"{i:012d}", "MembershipOpenDate": ts(d), "MembershipStatus": s,
         "IsTestAccount": t, "CreatedDate": ts("2010-01-01 00:00:00"), "DateOfBirth": date(1980, 1, 1)}
        for i, d, s, t in spec
    ]
    return spark.createDataFrame(_rows(schemas.MEMBERS, records), schemas.MEMBERS)


def accounts(spark: SparkSession) -> DataFrame:
    spec = [
        (10, 1, "CHK", "O", "1500.00"),
        (11, 1, "SAV", "D", "200.00"),
        (12, 1, "CHK", "O", "50.00"),
        (20, 2, "CHK", "O", "80.00"),
        (21, 2, "CD", "C", "999.00"),
        (30, 3, None, "O", None),
        (50, 5, "SHR", "O", "25.00"),
        (60, 6, "CHK", "O", "10.00"),
        (70, 7, "CHK", "O", "10.00"),
    ]
    records = [
        {"AccountID": a, "AccountNumber": str(a), "MemberID": m, "AccountTypeCode": t, "AccountStatus": s,
         "CurrentBalance": None if b is None else Decimal(b), "OpenDate": date(2010, 1, 1), "BranchID": 1,
         "CreatedDate": ts("2010-01-01 00:00:00")}
        for a, m, t, s, b in spec
    ]
    return spark.createDataFrame(_rows(schemas.ACCOUNTS, records), schemas.ACCOUNTS)


TRANSACTIONS = [
    (1, 10, 1, "2023-08-03 23:59:59", "BR", "-30.00", "530.00", "NSF FEE", False),
    (2, 10, 1, "2023-08-04 00:00:00", "BR", "-30.00", "500.00", "NSF FEE", False),
    (3, 10, 1, "2023-11-02 00:00:00", "ACH", "1000.00", "1500.00", "VENDOR REFUND", False),
    (4, 10, 1, "2023-12-02 02:00:00", "POS", "-20.00", "1480.00", "GROCERY", False),
    (5, 10, 1, "2024-01-01 02:00:00", "POS", "-10.00", "1470.00", None, False),
    (6, 10, 1, "2024-01-20 09:00:00", "POS", "-5.00", "1465.00", "CAFE", False),
    (7, 10, 1, "2024-01-25 09:00:00", "WEB", "35.00", "1500.00", "Online transfer", False),
    (8, 20, 2, "2023-12-15 10:00:00", "POS", "-15.00", None, "FUEL", False),
    (9, 20, 2, "2023-12-20 10:00:00", "BR", "-25.00", "80.00", "payroll correction", False),
    (10, 20, 2, "2024-01-10 10:00:00", "ACH", "500.00", "580.00", "PAYROLL", True),
    (11, 30, 3, "2024-01-05 08:00:00", "BR", "40.00", "100.00", "DirDep ACME", False),
    (12, 30, 3, "2024-01-05 08:00:00", "BR", "-30.00", "70.00", "non-sufficient funds", False),
    (13, 60, 6, "2024-01-10 10:00:00", "BR", "-30.00", "10.00", "OVERDRAFT FEE", False),
    (14, 70, 7, "2024-01-10 10:00:00", "BR", "-30.00", "10.00", "NSF FEE", False),
]


def transactions(spark: SparkSession) -> DataFrame:
    records = [
        {"TransactionID": i, "AccountID": a, "MemberID": m, "TransactionDate": ts(d), "ChannelCode": c,
         "Amount": None if amt is None else Decimal(amt), "RunningBalance": None if bal is None else Decimal(bal),
         "Description": desc, "IsReversed": rev, "TransactionTypeCode": "ADJ", "CreatedDate": ts(d)}
        for i, a, m, d, c, amt, bal, desc, rev in TRANSACTIONS
    ]
    return spark.createDataFrame(_rows(schemas.TRANSACTIONS, records), schemas.TRANSACTIONS)


def logins(spark: SparkSession) -> DataFrame:
    spec = [
        (1, "2023-11-02 02:00:00"),
        (1, "2024-01-30 08:00:00"),
        (1, "2024-01-30 08:00:00"),
        (2, "2023-11-02 01:59:59"),
        (3, "2024-01-15 12:00:00"),
        (6, "2024-01-15 12:00:00"),
    ]
    return spark.createDataFrame([(m, ts(d), "WEB") for m, d in spec], schemas.LOGINS)
