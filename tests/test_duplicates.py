"""Duplicate members against a comparison of all pairs, on made-up people."""

import random
from datetime import date

from pyspark.sql import functions as F

from memberlens.operators.duplicates import duplicate_members

PEOPLE = "MemberID long, FirstName string, LastName string, DateOfBirth date, SSNLast4 string, PhoneNumber string"


def one_slip(a, b):
    """Whether two names differ by at most one letter added, dropped or replaced."""
    if len(a) > len(b):
        a, b = b, a
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and b[at + 1 :] == a[at + (len(a) == len(b)) :]


def test_pairs_equal_a_comparison_of_all(spark):
    chance = random.Random(2)
    names = ["Ann", "Anne", "ANA ", "Bo", "B", "", None, "Zoë", "Zoe"]
    people = [
        (n, chance.choice(names), chance.choice(names), chance.choice([None, date(1980, 1, 1), date(1981, 1, 1)]), chance.choice([None, "0001", "0002"]), chance.choice([None, "555", " 555", "777"]))
        for n in range(-60, 60)
    ]
    plain = [(n, *(str(value).strip().upper() if value is not None else "" for value in details)) for n, *details in people]
    expected = {
        (a[0], b[0])
        for a in plain
        for b in plain
        if a[0] > b[0] and a[1] and a[2] and b[1] and b[2] and one_slip(a[1], b[1]) and one_slip(a[2], b[2]) and sum(x == y != "" for x, y in zip(a[3:], b[3:])) >= 2
    }
    found = [tuple(row) for row in duplicate_members(spark.createDataFrame(people + people[:20], PEOPLE)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_a_placeholder_that_all_share_pairs_nobody(spark):
    crowd = spark.range(20000).select(
        F.col("id").alias("MemberID"), F.lit("Ann").alias("FirstName"), F.md5(F.col("id").cast("string")).alias("LastName"),
        F.lit(date(1900, 1, 1)).alias("DateOfBirth"), F.lit("0000").alias("SSNLast4"), F.lit(None).cast("string").alias("PhoneNumber"),
    )
    assert duplicate_members(crowd).count() == 0
