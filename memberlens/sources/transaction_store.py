"""Transactions stored partitioned by UTC transaction date.

Later runs filter on ``txn_date`` and read only the folders of the days they
need (partition pruning).  Rewriting replaces only the dates present in the
new rows.  Rows are range-partitioned by (txn_date, TransactionID) before the
write, so each task writes a contiguous run of dates - few files per date -
and a busy day is still split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens import schemas
from memberlens.functions import utc_date

DATE_COLUMN = "txn_date"
STORE_SCHEMA = T.StructType([*schemas.TRANSACTIONS.fields, T.StructField(DATE_COLUMN, T.DateType(), True)])


def write_by_date(transactions: DataFrame, path: str, parts: int | None = None) -> None:
    parts = parts or int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [f.name for f in schemas.TRANSACTIONS.fields]
    dated = transactions.select(*columns, utc_date(F.col("TransactionDate")).alias(DATE_COLUMN))
    (
        dated.repartitionByRange(parts, DATE_COLUMN, "TransactionID")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COLUMN)
        .parquet(path)
    )


def read_by_date(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The stored rows, optionally only txn_date in [start, end] (pruned at listing)."""
    df = spark.read.schema(STORE_SCHEMA).parquet(path).select(*[f.name for f in STORE_SCHEMA.fields])
    if start is not None:
        df = df.where(F.col(DATE_COLUMN) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(DATE_COLUMN) <= F.lit(end))
    return df
