"""Constants that fix what the member features mean."""

from __future__ import annotations

from datetime import datetime, timezone

# The run instant every job is evaluated at unless the caller passes another.
DEFAULT_AS_OF = datetime(2024, 1, 31, 2, 0, 0, tzinfo=timezone.utc)

# Description patterns searched case-insensitively and unanchored:
# payroll-like credits, and non-sufficient-funds / overdraft fees.
DIRECT_DEPOSIT_PATTERN = r"PAYROLL|DIRECT\s+DEP|DIR\s*DEP|ACH\s+CREDIT"
NSF_PATTERN = r"NSF|NON.SUFFICIENT|INSUFFICIENT\s+FUNDS|OVERDRAFT\s+FEE"
# The same fee pattern with NSF only as a whole word (letters, digits and
# underscore are word characters), so "TRANSFER" and "NSFEE" no longer count.
NSF_STRICT_PATTERN = r"(?<![\p{L}\p{N}_])NSF(?![\p{L}\p{N}_])|NON.SUFFICIENT|INSUFFICIENT\s+FUNDS|OVERDRAFT\s+FEE"

# For each pattern, words of which every match contains at least one (upper
# case).  Checking them first is cheap and lets most descriptions skip the regex.
PATTERN_WORDS = {
    DIRECT_DEPOSIT_PATTERN: ("PAYROLL", "DIR", "CREDIT"),
    NSF_PATTERN: ("NSF", "SUFFICIENT", "OVERDRAFT"),
    NSF_STRICT_PATTERN: ("NSF", "SUFFICIENT", "OVERDRAFT"),
}

# Lookbacks of the transaction extracts, in days back from the run date's midnight.
SHORT_LOOKBACK_DAYS = 90
LONG_LOOKBACK_DAYS = 180
# Trailing windows measured from the run instant, in whole 24-hour days.
LOGIN_WINDOW_DAYS = 90
SWIPE_WINDOW_DAYS = 30

NUMERIC_FEATURES = [
    "tenure_years",
    "product_count",
    "login_freq_90d",
    "avg_balance_trend",
    "nsf_count_6m",
    "debit_swipe_delta",
]
FLAG_FEATURES = ["has_direct_deposit"]
FEATURE_COLUMNS = [
    "tenure_years",
    "product_count",
    "has_direct_deposit",
    "login_freq_90d",
    "avg_balance_trend",
    "nsf_count_6m",
    "debit_swipe_delta",
]
OUTPUT_COLUMNS = ["MemberID", *FEATURE_COLUMNS, "feature_date", "pulled_at"]
# Columns of a stored version that are not features.
METADATA_COLUMNS = ("MemberID", "feature_date", "pulled_at")
