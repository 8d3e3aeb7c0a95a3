"""Median imputation of the numeric features and its report.

Spark's exact ``median`` merges every partial buffer in one task.  ``exact_medians``
instead brackets the middle ranks with ``percentile_approx`` and then counts, in one
distributed pass, only the values inside the bracket.  How many distinct values lie
inside follows from the row count; while that is more than the driver should receive,
the bracket is narrowed again.  The result is the exact median: the middle value, or
the mean of the two middle values.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BRACKET_ACCURACY = 100_000
# Distinct values of one column that the driver may receive.
MOST_COLLECTED = 10_000


def null_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Nulls per column, all in one aggregate."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


def null_counts_and_medians(
    df: DataFrame, columns: Sequence[str], numeric: Sequence[str]
) -> tuple[dict[str, int], dict[str, float | None]]:
    """Nulls of ``columns`` and exact medians of the ``numeric`` ones that have nulls."""
    counts = null_counts(df, columns)
    return counts, exact_medians(df, [c for c in numeric if counts[c] > 0])


@dataclass
class _Bracket:
    """Two values around a column's median; ``inside`` bounds the distinct values from one to the other."""

    rows: int
    low: float
    high: float
    inside: float

    @property
    def middle(self) -> tuple[int, int]:
        """The ranks (from 0) of the one or two middle values."""
        return (self.rows - 1) // 2, self.rows // 2


def _first_brackets(df: DataFrame, values: dict[str, Column], accuracy: int) -> dict[str, _Bracket]:
    """A bracket for each column that has a value."""
    margin = 2.0 / accuracy
    probes = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    row = df.agg(
        *[F.count(v).alias(f"n_{c}") for c, v in values.items()],
        *[F.percentile_approx(v, probes, accuracy).alias(f"q_{c}") for c, v in values.items()],
    ).first()
    return {c: _Bracket(row[f"n_{c}"], *row[f"q_{c}"], row[f"n_{c}"] * 6 / accuracy + 2) for c in values if row[f"n_{c}"]}


def _narrowed(df: DataFrame, value: Column, bracket: _Bracket, accuracy: int) -> _Bracket:
    """A bracket inside ``bracket``, from the ranks of the values strictly between its ends."""
    between = (value > F.lit(bracket.low)) & (value < F.lit(bracket.high))
    upto, inner = df.agg(F.count_if(value <= F.lit(bracket.low)), F.count_if(between)).first()
    if not inner:
        return replace(bracket, inside=2)
    first, last = bracket.middle
    margin = 2.0 / accuracy
    probes = [min(1.0, max(0.0, p)) for p in ((first - upto) / inner - margin, (last + 1 - upto) / inner + margin)]
    low, high = df.agg(F.percentile_approx(F.when(between, value), probes, accuracy)).first()[0]
    return _Bracket(
        bracket.rows,
        bracket.low if first < upto else low,
        bracket.high if last >= upto + inner else high,
        inner * (probes[1] - probes[0] + 2 / accuracy) + 2,
    )


def _median_from_bracket(bracket: _Bracket, below: int, counted: list[tuple[float, int]]) -> float:
    """The median from sorted (value, count) pairs that start at rank ``below``."""
    ends = list(accumulate((count for _, count in counted), initial=below))[1:]
    places = [bisect_right(ends, rank) for rank in bracket.middle]
    if bracket.middle[0] < below or places[1] == len(counted):
        raise RuntimeError("the approximate percentiles missed the median by more than their error bound")
    low, high = (counted[place][0] for place in places)
    return low if low == high else (low + high) / 2.0


def exact_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = BRACKET_ACCURACY, most_collected: int = MOST_COLLECTED
) -> dict[str, float | None]:
    """Exact median of each column's non-null values (None when there are none)."""
    if not columns:
        return {}
    values = {c: F.col(c).cast("double") for c in columns}
    brackets = _first_brackets(df, values, accuracy)
    for c in brackets:
        while brackets[c].inside > most_collected:
            brackets[c] = _narrowed(df, values[c], brackets[c], accuracy)
    medians: dict[str, float | None] = dict.fromkeys(columns)
    if not brackets:
        return medians

    # One pass: for each column, values inside the bracket with their counts;
    # values below it fall into one null-valued group per column.
    entries = [
        F.when(
            values[c] <= F.lit(bracket.high),
            F.struct(F.lit(c).alias("name"), F.when(values[c] >= F.lit(bracket.low), values[c]).alias("value")),
        )
        for c, bracket in brackets.items()
    ]
    counted = (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy(F.col("e.name").alias("name"), F.col("e.value").alias("value"))
        .count()
        .collect()
    )
    for c, bracket in brackets.items():
        found = {row["value"]: row["count"] for row in counted if row["name"] == c}
        below = found.pop(None, 0)
        medians[c] = _median_from_bracket(bracket, below, sorted(found.items()))
    return medians


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One row: a value of each column whose rank is within n/accuracy of the middle.

    Never interpolated; null when the column has no non-null value.
    """
    return df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns])


def medians_row(spark, medians: dict[str, float | None]) -> DataFrame:
    """The medians as a one-row DataFrame of doubles."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.DoubleType(), True) for c in medians])
    return spark.createDataFrame([tuple(medians.values())], schema)


def fill_features(df: DataFrame, medians: dict[str, float | None], flags: Sequence[str]) -> DataFrame:
    """Fill numeric nulls with their column's median (unrounded) and null flags
    with false.  A column without a median stays null; non-null values never change."""
    fills = {c: F.coalesce(F.col(c), F.lit(m).cast("double")) for c, m in medians.items() if m is not None}
    fills.update({c: F.coalesce(F.col(c), F.lit(False)) for c in flags})
    return df.withColumns(fills)


def imputation_report(
    counts: dict[str, int], medians: dict[str, float | None], flags: Sequence[str], order: Sequence[str]
) -> list[tuple[str, int, str, float | None]]:
    """Rows (column_name, null_count, fill, fill_value) for columns with nulls."""
    rows = []
    for c in order:
        if counts.get(c, 0) == 0:
            continue
        if c in flags:
            rows.append((c, counts[c], "false", None))
        elif medians.get(c) is None:
            rows.append((c, counts[c], "no median", None))
        else:
            rows.append((c, counts[c], "median", float(medians[c])))
    return rows
