"""Column expressions shared by the operators: time arithmetic, run stamps,
pattern search and parsing of text values."""

from memberlens.functions.columns import (
    as_of_instant,
    as_of_lit,
    elapsed_days,
    feature_date_stamp,
    lookback_start,
    order_key,
    pattern_found,
    pulled_at_stamp,
    snapshot_date_tag,
    trailing_start,
    utc_date,
)

__all__ = [
    "as_of_instant",
    "as_of_lit",
    "elapsed_days",
    "feature_date_stamp",
    "lookback_start",
    "order_key",
    "pattern_found",
    "pulled_at_stamp",
    "snapshot_date_tag",
    "trailing_start",
    "utc_date",
]
