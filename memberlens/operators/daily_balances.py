"""Daily account balances, carried over days without transactions.

An account's balance on a day is the running balance of its last transaction up to
the end of that day.  No row per day is made: each closing balance holds for a
stretch of days.  Transactions are reduced to one closing balance per account and
day in the scan's own tasks, those before the window to a single one, so a
busy account is at most one row for each day of the window after that.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.config import SHORT_LOOKBACK_DAYS
from memberlens.functions import as_of_instant, lookback_start, order_key, utc_date


def balance_stretches(transactions: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """(AccountID, start_date, days, cents): stretches of days with one balance.

    They cover the ``days`` UTC days before the date of ``as_of``, from each account's
    first transaction on.  Rows without a date or a running balance are left out.
    """
    first, end = lookback_start(as_of, days).date(), as_of_instant(as_of).date()
    order = order_key(F.col("TransactionDate"), F.col("TransactionID"))
    known = transactions.where((F.col("TransactionDate") < F.lit(lookback_start(as_of, 0))) & F.col("RunningBalance").isNotNull())
    day = F.greatest(utc_date(F.col("TransactionDate")), F.lit(first - timedelta(days=1))).alias("day")
    closing = known.groupBy("AccountID", day).agg(F.max_by("RunningBalance", order).alias("balance"))
    following = F.coalesce(F.lead("day").over(Window.partitionBy("AccountID").orderBy("day")), F.lit(end))
    start = F.greatest("day", F.lit(first))
    stretches = closing.select(
        "AccountID", start.alias("start_date"), F.datediff(following, start).cast("long").alias("days"), (F.col("balance") * 100).cast("long").alias("cents")
    )
    return stretches.where("days > 0")


def rounded_mean(total: Column, count: Column) -> Column:
    """total / count of whole cents as an amount, rounded to the cent, halves away from zero; exact."""
    cents = F.signum(total).cast("long") * F.call_function("div", 2 * F.abs(total) + count, 2 * count)
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(15,2)")


def average_daily_balance(transactions: DataFrame, as_of: datetime, days: int = SHORT_LOOKBACK_DAYS) -> DataFrame:
    """Per account: days with a known balance, their mean and lowest balance, and the days overdrawn."""
    stretches = balance_stretches(transactions, as_of, days)
    totals = stretches.groupBy("AccountID").agg(
        F.sum("days").alias("days_counted"),
        F.sum(F.col("cents") * F.col("days")).alias("total"),
        F.min("cents").alias("lowest"),
        F.coalesce(F.sum(F.when(F.col("cents") < 0, F.col("days"))), F.lit(0)).alias("overdrawn_days"),
    )
    return totals.select(
        "AccountID",
        "days_counted",
        rounded_mean(F.col("total"), F.col("days_counted")).alias("average_daily_balance"),
        rounded_mean(F.col("lowest"), F.lit(1)).alias("lowest_balance"),
        "overdrawn_days",
    )
