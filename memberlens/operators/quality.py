"""Data-quality checks on a feature table, with a per-check report.

Checks (one unexpected row fails a check):

* ``not_null`` - MemberID is null; percent over all rows.
* ``unique`` - every row whose non-null MemberID occurs more than once.
* ``tenure_min`` - tenure_years < 0.
* ``product_count_range`` - product_count outside [1, 15].
* ``churn_score_range`` - churn_score outside [0, 1], only when that column
  exists; otherwise SKIP.

The last four ignore nulls and take the percent over non-null rows.  A check
whose column is missing reports ERROR and the others still run.  The closing
``overall`` row passes only if every non-SKIP check passed.

All checks of all versions come from one two-level aggregate: first by
(version, MemberID), which also yields duplicate counts, then by version.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

PASS, FAIL, ERROR, SKIP = "PASS", "FAIL", "ERROR", "SKIP"


@dataclass(frozen=True)
class Check:
    name: str
    column: str
    low: float | None = None
    high: float | None = None
    optional: bool = False

    def violates(self) -> Column:
        c = F.col(self.column)
        if self.high is None:
            return c < F.lit(self.low)
        return ~c.between(F.lit(self.low), F.lit(self.high))


ID_COLUMN = "MemberID"
VALUE_CHECKS = [
    Check("tenure_min", "tenure_years", low=0),
    Check("product_count_range", "product_count", low=1, high=15),
    Check("churn_score_range", "churn_score", low=0.0, high=1.0, optional=True),
]
CHECK_ORDER = ["not_null", "unique", *[c.name for c in VALUE_CHECKS]]


def _result(name: str, status: Column | str, unexpected: Column | None, base: Column | None) -> Column:
    if unexpected is None:
        return F.struct(
            F.lit(name).alias("check"),
            F.lit(status).alias("status"),
            F.lit(None).cast("long").alias("unexpected_count"),
            F.lit(None).cast("double").alias("unexpected_percent"),
        )
    unexpected = F.coalesce(unexpected, F.lit(0)).cast("long")
    base = F.coalesce(base, F.lit(0)).cast("long")
    percent = F.when(base > 0, F.lit(100.0) * unexpected / base).otherwise(F.lit(0.0))
    return F.struct(
        F.lit(name).alias("check"),
        F.when(unexpected == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
        unexpected.alias("unexpected_count"),
        percent.alias("unexpected_percent"),
    )


def validate_features(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Report (``by``..., check, status, unexpected_count, unexpected_percent)."""
    by = list(by or [])
    columns = set(df.columns)
    has_id = ID_COLUMN in columns
    present = [c for c in VALUE_CHECKS if c.column in columns]

    first = df.groupBy(*by, *([ID_COLUMN] if has_id else [])).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(c.violates()).alias(f"{c.name}_bad") for c in present],
        *[F.count(c.column).alias(f"{c.name}_base") for c in present],
    )
    id_null = F.col(ID_COLUMN).isNull() if has_id else F.lit(False)
    second = first.groupBy(*by).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(id_null, F.col("n"))).alias("null_rows"),
        F.sum(F.when(~id_null, F.col("n"))).alias("keyed_rows"),
        F.sum(F.when(~id_null & (F.col("n") > 1), F.col("n"))).alias("repeated_rows"),
        *[F.sum(f"{c.name}_bad").alias(f"{c.name}_bad") for c in present],
        *[F.sum(f"{c.name}_base").alias(f"{c.name}_base") for c in present],
    )

    results = []
    if has_id:
        results.append(_result("not_null", PASS, F.col("null_rows"), F.col("rows")))
        results.append(_result("unique", PASS, F.col("repeated_rows"), F.col("keyed_rows")))
    else:
        results.append(_result("not_null", ERROR, None, None))
        results.append(_result("unique", ERROR, None, None))
    for check in VALUE_CHECKS:
        if check in present:
            results.append(_result(check.name, PASS, F.col(f"{check.name}_bad"), F.col(f"{check.name}_base")))
        else:
            results.append(_result(check.name, SKIP if check.optional else ERROR, None, None))

    statuses = second.select(*by, F.array(*results).alias("results"))
    applicable = F.filter("results", lambda r: r["status"] != F.lit(SKIP))
    not_passed = F.size(F.filter(applicable, lambda r: r["status"] != F.lit(PASS)))
    overall = F.struct(
        F.lit("overall").alias("check"),
        F.when(not_passed == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
        not_passed.cast("long").alias("unexpected_count"),
        F.lit(None).cast("double").alias("unexpected_percent"),
    )
    return statuses.select(*by, F.inline(F.concat("results", F.array(overall))))


def overall_passed(report: DataFrame) -> bool:
    """True when every report's overall row passed (and there is at least one)."""
    rows = report.where(F.col("check") == "overall").select("status").collect()
    return bool(rows) and all(r["status"] == PASS for r in rows)


def log_report(report: DataFrame) -> None:
    for row in report.collect():
        if row["check"] == "overall":
            log.info("feature quality: %s, checks not passed: %s", row["status"], row["unexpected_count"])
        elif row["status"] == FAIL:
            log.warning("feature quality: %s found %s bad rows (share %.3f)", row["check"], row["unexpected_count"], row["unexpected_percent"] / 100)
        else:
            log.info("feature quality: check %s ended as %s", row["check"], row["status"])
