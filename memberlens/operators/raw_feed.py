"""The raw text transaction feed: typed parsing and quarantine of bad rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions.parse import parse_decimal, parse_flag, parse_long, parse_utc_timestamp

# Fields a row needs to be accepted, in the order a rejection names them.
REQUIRED_FIELDS = [
    ("TransactionID", "transaction_id"),
    ("AccountID", "account_id"),
    ("MemberID", "member_id"),
    ("TransactionDate", "transaction_date"),
    ("Amount", "amount"),
]


# Columns of a parsed feed row, in order.
PARSED_NAMES = [
    "TransactionID",
    "AccountID",
    "MemberID",
    "TransactionDate",
    "ChannelCode",
    "Amount",
    "RunningBalance",
    "Description",
    "IsReversed",
    "pulled_at",
]


def parsed_columns() -> list[Column]:
    """Typed columns; ChannelCode, Description and pulled_at pass through unchanged."""
    return [
        parse_long(F.col("TransactionID")).alias("TransactionID"),
        parse_long(F.col("AccountID")).alias("AccountID"),
        parse_long(F.col("MemberID")).alias("MemberID"),
        parse_utc_timestamp(F.col("TransactionDate")).alias("TransactionDate"),
        F.col("ChannelCode"),
        parse_decimal(F.col("Amount")).alias("Amount"),
        parse_decimal(F.col("RunningBalance")).alias("RunningBalance"),
        F.col("Description"),
        parse_flag(F.col("IsReversed")).alias("IsReversed"),
        F.col("pulled_at"),
    ]


def parse_transactions(feed: DataFrame) -> DataFrame:
    """One typed row per feed row; unparseable values become null."""
    return feed.select(*parsed_columns())


def with_reject_reason(feed: DataFrame) -> DataFrame:
    """Parsed columns, the raw TransactionID text and ``reason``: the first
    required field that failed to parse, or null for an accepted row."""
    parsed = feed.select(F.col("TransactionID").alias("raw_transaction_id"), *parsed_columns())
    reason = F.lit(None).cast("string")
    for column, label in reversed(REQUIRED_FIELDS):
        reason = F.when(F.col(column).isNull(), F.lit(label)).otherwise(reason)
    return parsed.withColumn("reason", reason)


def quarantine(feed: DataFrame, path: str) -> None:
    """Write accepted and rejected rows in one pass, as ``outcome=accepted`` and
    ``outcome=rejected`` partitions of ``path``, which must not exist yet.
    Together they are exactly the input rows."""
    tagged = with_reject_reason(feed).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(path)


def read_accepted(spark, path: str) -> DataFrame:
    """The accepted rows of a quarantine folder, with their parsed values."""
    return spark.read.parquet(path).where(F.col("outcome") == "accepted").select(*PARSED_NAMES)


def read_rejected(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "rejected").select("raw_transaction_id", "reason")
