"""Parsing of text values into typed columns; anything malformed becomes null.

All parsers first strip surrounding white space (Unicode white space and the
ASCII separator controls).  Formats are checked with a pattern first, so a
value is either read exactly as the format says or rejected - never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# yyyy-MM-dd, optionally followed by ' ' or 'T', HH:mm:ss, up to six fraction
# digits and 'Z' or an offset +HH:MM / -HH:MM.
_TIMESTAMP = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def parse_long(text: Column) -> Column:
    """An optional sign and digits within the 64-bit range, else null."""
    t = strip_space(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("long"))


def parse_decimal(text: Column, precision: int = 15, scale: int = 2) -> Column:
    """A decimal numeral with optional sign, fraction and exponent, rounded
    half-up to ``scale`` places; NaN, separators, signs of currency, words and
    out-of-range values give null."""
    t = strip_space(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def parse_utc_timestamp(text: Column) -> Column:
    """ISO date or date-time as an instant; no offset means UTC.

    Impossible dates, other layouts (MM/dd/yyyy), words and empty text give null.
    """
    t = strip_space(text)
    day = F.regexp_extract(t, _TIMESTAMP, 1)
    clock = F.regexp_extract(t, _TIMESTAMP, 2)
    fraction = F.regexp_extract(t, _TIMESTAMP, 3)
    offset = F.regexp_extract(t, _TIMESTAMP, 4)
    normalized = F.concat(
        day,
        F.lit(" "),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.lit("."),
        F.rpad(fraction, 6, "0"),
        F.when((offset == "") | (offset == "Z"), F.lit("+00:00")).otherwise(offset),
    )
    return F.when(t.rlike(_TIMESTAMP), F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))


def parse_flag(text: Column) -> Column:
    """'1' / 'true' -> true, '0' / 'false' -> false (any case), else null."""
    t = F.lower(strip_space(text))
    return F.when(t.isin("1", "true"), F.lit(True)).when(t.isin("0", "false"), F.lit(False))
