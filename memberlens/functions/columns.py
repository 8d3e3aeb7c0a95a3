"""Time, stamp and pattern expressions.

Every job is evaluated at one UTC instant ``as_of``.  Cut-offs derived from it
are computed once on the driver and enter plans as timestamp literals, so
Catalyst folds them and pushes them into the Parquet scan.
"""

from __future__ import annotations

import functools
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_of_instant(as_of: datetime | str | date | None = None) -> datetime:
    """Normalise a run instant to an aware UTC datetime.

    Naive datetimes and strings without an offset are taken as UTC; a date
    means midnight UTC of that day.
    """
    from memberlens.config import DEFAULT_AS_OF

    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        text = as_of.strip().replace("Z", "+00:00")
        as_of = datetime.fromisoformat(text)
    elif isinstance(as_of, date) and not isinstance(as_of, datetime):
        as_of = datetime.combine(as_of, time(0), tzinfo=timezone.utc)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def as_of_lit(as_of: datetime) -> Column:
    """The run instant as a timestamp literal (independent of the session time zone)."""
    return F.lit(as_of_instant(as_of))


def lookback_start(as_of: datetime, days: int) -> datetime:
    """Midnight UTC of the day ``days`` days before the run's UTC date.

    This is the lower bound of an N-day transaction extract; it has no upper bound.
    """
    run_day = as_of_instant(as_of).date()
    return datetime.combine(run_day - timedelta(days=days), time(0), tzinfo=timezone.utc)


def trailing_start(as_of: datetime, days: int) -> datetime:
    """The instant exactly ``days`` × 24 hours before the run instant."""
    return as_of_instant(as_of) - timedelta(days=days)


def pulled_at_stamp(as_of: datetime) -> str:
    """ISO-8601 UTC stamp with six fractional digits, e.g. 2024-01-31T02:00:00.000000+00:00."""
    return as_of_instant(as_of).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def feature_date_stamp(as_of: datetime) -> str:
    """The run's UTC date as yyyy-MM-dd."""
    return as_of_instant(as_of).strftime("%Y-%m-%d")


def snapshot_date_tag(as_of: datetime) -> str:
    """The run's UTC date as yyyyMMdd, used in snapshot names."""
    return as_of_instant(as_of).strftime("%Y%m%d")


def _floor_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounded towards minus infinity, exact for any long."""
    return F.floor(numerator.cast("decimal(20,0)") / F.lit(divisor)).cast("long")


def elapsed_days(end: Column, start: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (a negative span of
    half a day gives -1).  Calendar days do not matter, unlike ``datediff``."""
    diff = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return _floor_div(diff, MICROS_PER_DAY)


def order_key(ts: Column, row_id: Column, nulls_last: bool = False) -> Column:
    """One decimal(38,0) that sorts exactly like the pair (ts, row_id).

    micros(ts) * 10^20 + (row_id + 2^63): the shifted id is below 10^20, so the
    timestamp decides first and the id breaks ties.  A single decimal keeps
    ``min_by`` on a hash aggregate, where a struct key would force a sort-based
    one.  Null when either part is null, unless ``nulls_last`` puts a null part after
    every value.
    """
    micros = F.unix_micros(ts.cast("timestamp")).cast("decimal(38,0)")
    shifted_id = row_id.cast("decimal(38,0)") + F.lit(Decimal(2**63)).cast("decimal(38,0)")
    if nulls_last:
        micros = F.coalesce(micros, F.lit(Decimal(4 * 10**17)).cast("decimal(38,0)"))
        shifted_id = F.coalesce(shifted_id, F.lit(Decimal(2**64)).cast("decimal(38,0)"))
    return (micros * F.lit(Decimal(10**20)).cast("decimal(38,0)") + shifted_id).cast("decimal(38,0)")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts.cast("timestamp"))
    days = _floor_div(micros, MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def _folded_upper(text: Column) -> Column:
    """Upper case in which every character that matches an ASCII letter
    case-insensitively (Unicode rules) becomes that letter.

    Upper-casing already turns dotless i and long s into I and S; the dotted
    capital I and the Kelvin sign only fold to i and k through lower case, so
    they are mapped first.
    """
    return F.upper(F.translate(text, "\u0130\u212a", "IK"))


def pattern_found(text: Column, pattern: str, words: tuple[str, ...] | None = None) -> Column:
    """Whether ``text`` contains a match of ``pattern``, ignoring case.

    ``\\s`` and word boundaries follow Unicode (a no-break space is white space)
    and ``.`` matches anything but a line feed.  A null text gives false.
    ``words`` (upper-case ASCII) are words every match contains at least one
    of; texts containing none of them skip the regex.  By default they are
    looked up in ``config.PATTERN_WORDS``.
    """
    from memberlens.config import PATTERN_WORDS

    words = words if words is not None else PATTERN_WORDS.get(pattern)
    found = text.rlike("(?iUd)" + pattern)
    if words:
        folded = _folded_upper(text)
        candidate = functools.reduce(lambda a, b: a | b, [folded.contains(w) for w in words])
        found = F.when(candidate, found).otherwise(F.lit(False))
    return F.coalesce(found, F.lit(False))
