"""Member features for people outside, with place and birth too coarse to single anyone out.

Members are grouped by place and birth, finely at first.  Groups of at least ``k`` are
released as they are; everybody else goes on to the next, coarser level.  Which level
a member ends at depends only on postcode, state and birth year, so the levels are
worked out on counts of those, not on members.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.config import FEATURE_COLUMNS
from memberlens.session import materialize

SMALLEST_GROUP = 10
PLACE = ["ZipCode", "StateCode", "birth_year"]


def _levels() -> list[tuple[Column, Column, list[str]]]:
    """From fine to coarse: what is told of place and birth, and the columns that must be known for it."""
    year = F.col("birth_year").cast("string")
    decade = F.concat((F.col("birth_year") - F.col("birth_year") % 10).cast("string"), F.lit("s"))
    untold = F.lit(None).cast("string")
    return [
        (F.col("ZipCode"), year, ["ZipCode", "birth_year"]),
        (F.substring("ZipCode", 1, 3), decade, ["ZipCode", "birth_year"]),
        (F.col("StateCode"), decade, ["StateCode", "birth_year"]),
        (F.col("StateCode"), untold, ["StateCode"]),
        (untold, untold, []),
    ]


def _join_places(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on ``columns``, where two nulls are equal."""
    right = right.withColumnsRenamed({name: f"same_{name}" for name in columns})
    equal = [F.col(name).eqNullSafe(F.col(f"same_{name}")) for name in columns]
    return left.join(right, equal, how).drop(*(f"same_{name}" for name in columns))


def coarse_places(places: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """``area`` and ``born`` for each row of ``places`` (``PLACE`` and ``members``, a count) that may be released."""
    waiting, released = places, []
    for area, born, needed in _levels():
        known = reduce(Column.__and__, [F.col(name).isNotNull() for name in needed], F.lit(True))
        told = waiting.withColumns({"known": known, "area": area, "born": born})
        large = told.where("known").groupBy("area", "born").agg(F.sum("members").alias("together")).where(F.col("together") >= k)
        large = large.select("area", "born", F.lit(True).alias("large"))
        decided = _join_places(told, large, ["area", "born"], "left")
        decided = materialize(decided.withColumn("enough", F.col("known") & F.col("large").isNotNull()))
        released.append(decided.where("enough").select(*PLACE, "area", "born"))
        waiting = decided.where("not enough").select(*PLACE, "members")
    return reduce(DataFrame.unionByName, released)


def anonymous_features(features: DataFrame, members: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """The features of each member with ``area`` and ``born``, shared by at least ``k`` rows, instead of an identity.

    Repeated members count once.  Years of membership are whole, since exact ones tell
    the day of joining.  If fewer than ``k`` members are left at the end, they are not released.
    """
    details = members.select("MemberID", "ZipCode", "StateCode", F.year("DateOfBirth").alias("birth_year")).dropDuplicates(["MemberID"])
    known = materialize(features.dropDuplicates(["MemberID"]).join(details, "MemberID", "left"))
    places = coarse_places(materialize(known.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("members"))), k)
    told = _join_places(known, places, PLACE).withColumn("tenure_years", F.floor("tenure_years").cast("double"))
    return told.select("area", "born", *FEATURE_COLUMNS, "feature_date")
