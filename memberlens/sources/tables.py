"""Source tables as the core banking system holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens import schemas
from memberlens.session import prepare

MEMBERS = "members_raw"
ACCOUNTS = "accounts_raw"
TRANSACTIONS = "txns_raw"
LOGINS = "logins_raw"
TRANSACTION_FEED_TEXT = "txn_feed_text"
FEATURE_VERSIONS = "feature_versions"
MEMBER_OUTCOMES = "member_outcomes"
MEMBER_CHANGES = "member_changes"
ACCOUNT_CHANGES = "account_changes"
LOGIN_LOADS = "login_loads"

SCHEMAS = {
    MEMBERS: schemas.MEMBERS,
    ACCOUNTS: schemas.ACCOUNTS,
    TRANSACTIONS: schemas.TRANSACTIONS,
    LOGINS: schemas.LOGINS,
    TRANSACTION_FEED_TEXT: schemas.TRANSACTION_FEED_TEXT,
    FEATURE_VERSIONS: schemas.FEATURES,
    MEMBER_OUTCOMES: schemas.MEMBER_OUTCOMES,
    MEMBER_CHANGES: schemas.MEMBER_CHANGES,
    ACCOUNT_CHANGES: schemas.ACCOUNT_CHANGES,
    LOGIN_LOADS: schemas.LOGIN_LOADS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with the columns it is stored with.

    Declared columns get their declared types.  None is added or dropped, so checks
    and profiles see what is missing and what is new.
    """
    prepare(spark)
    table = spark.read.parquet(table_path(data_dir, name))
    declared = {field.name: field.dataType for field in SCHEMAS[name].fields} if name in SCHEMAS else {}
    return table.select(*(F.col(f"`{c}`").cast(declared[c]).alias(c) if c in declared else F.col(f"`{c}`") for c in table.columns))
