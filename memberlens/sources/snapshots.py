"""Raw CSV snapshots of the extracts, named by table, lookback and run date.

The CSV options make the round trip lossless: nulls are written as ``\\N`` so
they stay distinct from empty strings, surrounding spaces are kept, quotes are
doubled, and fields with line breaks are quoted and read back with
``multiLine``.  Timestamps carry six fractional digits and an offset.  Reading
uses the extract's schema and fails on a malformed record instead of
nulling it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.functions import snapshot_date_tag

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}


def snapshot_name(name: str, as_of: datetime, lookback_days: int | None = None) -> str:
    """e.g. members_20240131 or transactions_180d_20240131."""
    label = name if lookback_days is None else f"{name}_{lookback_days}d"
    return f"{label}_{snapshot_date_tag(as_of)}"


def snapshot_path(root: str, name: str, as_of: datetime, lookback_days: int | None = None) -> str:
    return f"{root.rstrip('/')}/{snapshot_name(name, as_of, lookback_days)}"


def _text_columns(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [field.name for field in df.schema.fields if isinstance(field.dataType, T.StringType)]
    return df.withColumns({name: F.regexp_replace(F.col(f"`{name}`"), pattern, replacement) for name in texts})


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write (or replace) one snapshot; other snapshots in the folder stay.

    A text that looks like the null mark gets one more backslash, which reading removes.
    """
    _text_columns(df, r"^(\\+N)$", r"\\$1").write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return _text_columns(spark.read.schema(schema).options(**READ_OPTIONS).csv(path), r"^\\(\\+N)$", "$1")
