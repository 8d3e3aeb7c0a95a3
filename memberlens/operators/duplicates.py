"""People who hold a second membership under misspelt or incomplete details.

Two records are one person if both names agree up to one letter, and two of birth date,
social security digits and phone number agree.  Candidates meet by such a pair of
details together with the last name short of one letter, so that a placeholder
date or number that many members share does not bring them all together.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DETAILS = ["DateOfBirth", "SSNLast4", "PhoneNumber"]


def _plain(name: str) -> Column:
    """Text in upper case without surrounding white space; null if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(F.col(name).cast("string"), r"(?U)^\s+|\s+$", "")), F.lit("")).alias(name)


def _slips(name: str) -> Column:
    """A name and all it becomes without one letter; names that differ by one letter have one of these in common."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda at: F.concat(F.substr(F.col(name), F.lit(1), at - 1), F.substr(F.col(name), at + 1))
    )
    return F.array_distinct(F.array_append(shorter, F.col(name)))


def duplicate_members(members: DataFrame) -> DataFrame:
    """Pairs of records taken for one person: ``MemberID``, the greater id, and ``duplicate_id``.

    Case and surrounding white space do not matter, and a missing value agrees with nothing.
    Repeated rows of a member count once.
    """
    people = members.dropDuplicates(["MemberID"]).select("MemberID", *(_plain(name) for name in ("FirstName", "LastName", *DETAILS)))
    people = people.where("FirstName is not null and LastName is not null")
    # A key is null unless both of its details are known.
    keys = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.lit(a + b).alias("kind"), F.col(a).alias("one"), F.col(b).alias("other"))) for a, b in combinations(DETAILS, 2)]
    keyed = people.select("MemberID", "FirstName", "LastName", F.explode(F.array_compact(F.array(*keys))).alias("details"))
    keyed = keyed.select("MemberID", "FirstName", "LastName", "details", F.explode(_slips("LastName")).alias("slip"))
    keyed = keyed.select("MemberID", "FirstName", "LastName", F.xxhash64("details", "slip").alias("key"), "details")
    other = keyed.select(F.col("MemberID").alias("duplicate_id"), F.col("FirstName").alias("first"), F.col("LastName").alias("last"), "key", F.col("details").alias("same"))
    close = (F.levenshtein("FirstName", "first") <= 1) & (F.levenshtein("LastName", "last") <= 1)
    met = keyed.join(other, "key").where((F.col("MemberID") > F.col("duplicate_id")) & (F.col("details") == F.col("same")) & close)
    return met.select("MemberID", "duplicate_id").distinct()
