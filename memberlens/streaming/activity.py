"""Daily activity per member, kept up to date from streamed transaction and login files.

Both jobs read their feed with the file stream source, aggregate with state
kept in the checkpoint folder, and write each micro-batch's changed keys to a
Parquet table that holds the newest row of each key (``KeyedUpsert``).  A restart resumes from the
checkpoint: processed files are not read again and no row is lost or counted
twice.  No watermark is set, so rows arriving weeks late still count.

Transactions are deduplicated on TransactionID before counting, so a repeated
load of a transaction - arriving in a later file - is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from memberlens import schemas
from memberlens.config import NSF_PATTERN
from memberlens.functions import pattern_found, utc_date
from memberlens.streaming.upsert import KeyedUpsert, stream_source_path

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("MemberID", T.LongType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("credit_total", T.DecimalType(25, 2)),
        T.StructField("debit_total", T.DecimalType(25, 2)),
        T.StructField("nsf_count", T.LongType()),
    ]
)
LOGIN_SCHEMA = T.StructType(
    [
        T.StructField("MemberID", T.LongType()),
        T.StructField("login_date", T.DateType()),
        T.StructField("logins", T.LongType()),
        T.StructField("devices", T.LongType()),
    ]
)


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_member_activity(transactions: DataFrame) -> DataFrame:
    """Per (MemberID, UTC date): distinct transactions, credit and debit totals, NSF-like rows.

    Works on a stream or a batch DataFrame.
    """
    amount = F.col("Amount")
    zero = F.lit(0).cast("decimal(25,2)")
    distinct_rows = transactions.where(F.col("TransactionDate").isNotNull()).dropDuplicates(["TransactionID"])
    return distinct_rows.groupBy("MemberID", utc_date(F.col("TransactionDate")).alias("txn_date")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), zero).alias("credit_total"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), zero).alias("debit_total"),
        F.count_if(pattern_found(F.col("Description"), NSF_PATTERN)).alias("nsf_count"),
    )


def daily_login_counts(logins: DataFrame) -> DataFrame:
    """Per (MemberID, UTC date): logins (repeats count) and distinct device codes."""
    return (
        logins.where(F.col("LoginDate").isNotNull())
        .groupBy("MemberID", utc_date(F.col("LoginDate")).alias("login_date"))
        .agg(F.count(F.lit(1)).alias("logins"), F.size(F.collect_set("DeviceType")).cast("long").alias("devices"))
    )


def _start(
    aggregate: DataFrame, sink: KeyedUpsert, checkpoint: str, available_now: bool, processing_time: str | None
) -> StreamingQuery:
    # Every transaction id stays in the state, so it is kept on disk, not in executor memory.
    aggregate.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = aggregate.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def start_activity_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stream transaction files under ``source`` into the activity table at ``table``."""
    reader = spark.readStream.schema(schemas.TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(source))
    return _start(daily_member_activity(stream), activity_table(table), checkpoint, available_now, processing_time)


def start_login_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stream login files under ``source`` into the daily login table at ``table``."""
    reader = spark.readStream.schema(schemas.LOGINS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(source))
    return _start(daily_login_counts(stream), login_table(table), checkpoint, available_now, processing_time)


def activity_table(path: str) -> KeyedUpsert:
    return KeyedUpsert(path, ["MemberID", "txn_date"], ACTIVITY_SCHEMA)


def login_table(path: str) -> KeyedUpsert:
    return KeyedUpsert(path, ["MemberID", "login_date"], LOGIN_SCHEMA)
