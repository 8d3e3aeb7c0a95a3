"""Build the member feature table: one row per extracted member row.

Plan shape (each aggregate is reduced to one row per key before any join)::

    txns (180 d window, pushed to the scan)
      -> partial aggregate by (AccountID, MemberID) -> semi join non-test members
           -> by MemberID: direct deposit, NSF count, POS swipe delta
           -> by AccountID: opening balance -> join accounts -> by owner:
                                                  product count, balance trend
    logins (90 d) -> by MemberID: login count
    member extract -> tenure -> left joins on MemberID (all sides share the
                                MemberID hash partitioning)
      -> staged table -> exact medians
      -> fill nulls -> stamp feature_date / pulled_at
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.config import FLAG_FEATURES, NSF_PATTERN, NUMERIC_FEATURES, OUTPUT_COLUMNS
from memberlens.functions import as_of_instant, feature_date_stamp, pulled_at_stamp
from memberlens.operators.features import (
    FeatureInputs,
    extracted_feature_inputs,
    feature_inputs,
    pair_activity,
    tenure_years,
    whole_extract_activity,
)
from memberlens.operators.impute import exact_medians, fill_features
from memberlens.session import materialize

log = logging.getLogger(__name__)

PRE_FILL_COLUMNS = OUTPUT_COLUMNS[:8]
COUNT_FEATURES = ["product_count", "login_freq_90d", "nsf_count_6m", "debit_swipe_delta"]


def assemble(
    parts: FeatureInputs, as_of: datetime | Column, long_window: bool = True, zero_absent: bool = False
) -> DataFrame:
    """Attach every feature to the member rows (before imputation).

    Numeric features are doubles; counts of absent activity are null, or 0
    when ``zero_absent``.
    """
    df = parts.members.join(parts.activity, on="MemberID", how="left").join(parts.accounts, on="MemberID", how="left")
    if parts.logins is not None:
        df = df.join(parts.logins, on="MemberID", how="left")
        logins = F.col("login_freq_90d")
    else:
        logins = F.lit(None)
    nsf = F.col("nsf_long" if long_window else "nsf_short")
    features = {
        "tenure_years": tenure_years(F.col("MembershipOpenDate"), as_of),
        "product_count": F.col("product_count"),
        "has_direct_deposit": F.col("has_direct_deposit"),
        "login_freq_90d": logins,
        "avg_balance_trend": F.col("avg_balance_trend"),
        "nsf_count_6m": nsf,
        "debit_swipe_delta": F.col("debit_swipe_delta"),
    }
    out = []
    for name, expr in features.items():
        if name in NUMERIC_FEATURES:
            expr = expr.cast("double")
            if zero_absent and name in COUNT_FEATURES:
                expr = F.coalesce(expr, F.lit(0.0))
        else:
            expr = expr.cast("boolean")
        out.append(expr.alias(name))
    return df.select("MemberID", *out)


def warn_of_missing_inputs(logins: bool, long_window: bool) -> None:
    if not logins:
        log.warning("login_freq_90d: no login table given; the column stays null")
    if not long_window:
        log.warning("nsf_count_6m: no 180-day window given; counting fees in the 90-day window")


def member_features_before_fill(
    members: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    logins: DataFrame | None = None,
    *,
    as_of: datetime | str | None = None,
    long_window: bool = True,
    zero_absent: bool = False,
    nsf_pattern: str = NSF_PATTERN,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """The feature table before imputation, from the raw source tables
    (or from ready per-(account, member) activity in ``pairs``)."""
    as_of = as_of_instant(as_of)
    warn_of_missing_inputs(logins is not None, long_window)
    parts = feature_inputs(members, accounts, transactions, logins, as_of, {"nsf": nsf_pattern}, pairs=pairs)
    return assemble(parts, as_of, long_window=long_window, zero_absent=zero_absent)


@dataclass
class FeatureBuild:
    """A finished build: the filled table, the table before filling and the fills."""

    features: DataFrame
    before_fill: DataFrame
    medians: dict[str, float | None]


def impute_and_stamp(before_fill: DataFrame, as_of: datetime) -> FeatureBuild:
    """Fill with exact medians over the output rows, then add the run stamps."""
    before_fill = materialize(before_fill)
    medians = exact_medians(before_fill, NUMERIC_FEATURES)
    for column, value in medians.items():
        if value is None:
            log.warning("impute %s: no non-null value, no median; the column stays null", column)
    filled = fill_features(before_fill, medians, FLAG_FEATURES).select(
        *PRE_FILL_COLUMNS,
        F.lit(feature_date_stamp(as_of)).alias("feature_date"),
        F.lit(pulled_at_stamp(as_of)).alias("pulled_at"),
    )
    return FeatureBuild(features=filled, before_fill=before_fill, medians=medians)


def build_member_features(
    members: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    logins: DataFrame | None = None,
    *,
    as_of: datetime | str | None = None,
    long_window: bool = True,
    zero_absent: bool = False,
    nsf_pattern: str = NSF_PATTERN,
) -> FeatureBuild:
    """Member features for the run instant ``as_of`` from the raw source tables.

    ``logins`` is optional (without it login_freq_90d stays null);
    ``long_window=False`` counts NSF fees in the 90-day window instead of the
    180-day one; ``zero_absent`` counts absent activity as 0 instead of filling
    it with the median.  Inputs are not modified.
    """
    as_of = as_of_instant(as_of)
    before = member_features_before_fill(
        members,
        accounts,
        transactions,
        logins,
        as_of=as_of,
        long_window=long_window,
        zero_absent=zero_absent,
        nsf_pattern=nsf_pattern,
    )
    return impute_and_stamp(before, as_of)


def build_from_extracts(
    members: DataFrame,
    accounts: DataFrame,
    transactions_90d: DataFrame,
    transactions_180d: DataFrame | None = None,
    logins: DataFrame | None = None,
    *,
    as_of: datetime | str,
    zero_absent: bool = False,
) -> FeatureBuild:
    """Member features from the extracts of a run, such as its saved raw snapshots.

    ``as_of`` is the instant of the run that made the extracts.  The 180-day extract
    holds the rows of the 90-day one as well, so only one of them is read.  Without it
    the 90-day extract is taken whole, NSF fees included; it may be a parsed text snapshot.
    """
    as_of = as_of_instant(as_of)
    long_window = transactions_180d is not None
    warn_of_missing_inputs(logins is not None, long_window)
    pairs = pair_activity(transactions_180d, as_of) if long_window else whole_extract_activity(transactions_90d, as_of)
    parts = extracted_feature_inputs(members, accounts, pairs, logins, as_of, ["nsf"])
    return impute_and_stamp(assemble(parts, as_of, long_window=long_window, zero_absent=zero_absent), as_of)
