"""Drift between stored feature versions.

A nightly run that reads a half-loaded source still passes the row-level
checks but moves whole columns: nulls jump, means shift.  For every stored
version and feature column this reports rows, nulls, mean and an approximate
median, and the change against the previous version (by date).

One aggregate per version (sketch-based medians merge map-side, so a large
version is not gathered in one task), then a window over the small
per-(version, column) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.config import FEATURE_COLUMNS

DATE_COLUMN = "feature_date"


def feature_version_drift(versions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(feature_date, column_name, rows, null_count, mean, median_approx,
    previous_feature_date, mean_change, null_count_change)."""
    stats = []
    for i, column in enumerate(FEATURE_COLUMNS):
        value = F.col(column).cast("double")
        stats += [
            F.count_if(F.col(column).isNull()).alias(f"n{i}"),
            F.avg(value).alias(f"m{i}"),
            F.percentile_approx(value, 0.5, accuracy).alias(f"q{i}"),
        ]
    per_version = versions.groupBy(DATE_COLUMN).agg(F.count(F.lit(1)).alias("rows"), *stats)
    entries = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(f"n{i}").alias("null_count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"q{i}").alias("median_approx"),
        )
        for i, column in enumerate(FEATURE_COLUMNS)
    ]
    long = per_version.select(DATE_COLUMN, "rows", F.inline(F.array(*entries)))
    previous = Window.partitionBy("column_name").orderBy(F.to_date(F.col(DATE_COLUMN)))
    return long.select(
        DATE_COLUMN,
        "column_name",
        "rows",
        "null_count",
        "mean",
        "median_approx",
        F.lag(DATE_COLUMN).over(previous).alias("previous_feature_date"),
        (F.col("mean") - F.lag("mean").over(previous)).alias("mean_change"),
        (F.col("null_count") - F.lag("null_count").over(previous)).alias("null_count_change"),
    )
