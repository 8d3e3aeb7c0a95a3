"""Days on which an account's balance moved to a new level.

Each account's daily balances are divided into segments by penalised least squares:
the squared deviations from each segment's mean, plus a price for every segment, are
as small as any division makes them.  A best division never cuts a stretch of equal
balances, so the search runs over stretches; an account has at most one for each day
of the window, however many transactions it has.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.config import LONG_LOOKBACK_DAYS
from memberlens.operators.daily_balances import balance_stretches, rounded_mean

SEGMENT_PRICE = 0.05
# Totals that differ by less than this part of the whole variation are ties; rounding errors are far smaller.
TIE = 1e-11


def level_starts(days: np.ndarray, cents: np.ndarray, price: float) -> list[int]:
    """The stretches at which the best segments start; on ties fewer segments, then the earliest start."""
    weight = np.concatenate([[0], np.cumsum(days)]).astype(np.float64)
    offset = (cents - int((days * cents).sum()) // int(days.sum())).astype(np.float64)
    total = np.concatenate([[0.0], np.cumsum(days * offset)])
    square = np.concatenate([[0.0], np.cumsum(days * offset * offset)])
    variation = max(0.0, square[-1] - total[-1] ** 2 / weight[-1])
    many = len(days)
    # From the last stretch back: the best total from each on, its segments and where its second one starts.
    best, segments, following = np.zeros(many + 1), np.zeros(many + 1, dtype=np.int64), np.zeros(many, dtype=np.int64)
    for start in range(many - 1, -1, -1):
        spread = square[start + 1 :] - square[start] - (total[start + 1 :] - total[start]) ** 2 / (weight[start + 1 :] - weight[start])
        sums = spread + price * variation + best[start + 1 :]
        tied = np.flatnonzero(sums <= sums.min() + TIE * variation) if variation else np.arange(len(sums))
        end = start + 1 + tied[np.argmin(segments[start + 1 + tied])]
        best[start], segments[start], following[start] = sums[end - start - 1], segments[end] + 1, end
    starts = [0]
    while following[starts[-1]] < many:
        starts.append(int(following[starts[-1]]))
    return starts


def balance_change_points(
    transactions: DataFrame, as_of: datetime, days: int = LONG_LOOKBACK_DAYS, price: float = SEGMENT_PRICE
) -> DataFrame:
    """Per account and level: its first and last day, the mean balance and the change from the level before.

    A further segment must explain at least ``price`` of the account's whole variation.
    """

    @F.arrow_udf("array<struct<skipped: int, days: long, total: long>>")
    def levels(stretches: pa.Array) -> pa.Array:
        fields = stretches.flatten()
        lengths, cents = (fields.field(name).to_numpy(zero_copy_only=False) for name in ("days", "cents"))
        bounds = np.concatenate([[0], np.cumsum(stretches.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        found = []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            length, balance = lengths[low:high], cents[low:high]
            starts = level_starts(length, balance, price)
            held = np.add.reduceat(length, starts)
            rows = zip(np.cumsum(held) - held, held, np.add.reduceat(length * balance, starts), strict=True)
            found.append([{"skipped": int(skipped), "days": int(day), "total": int(total)} for skipped, day, total in rows])
        return pa.array(found, pa.list_(pa.struct([("skipped", pa.int32()), ("days", pa.int64()), ("total", pa.int64())])))

    stretches = F.array_sort(F.collect_list(F.struct("start_date", "days", "cents")))
    accounts = balance_stretches(transactions, as_of, days).groupBy("AccountID").agg(stretches.alias("stretches"))
    parts = accounts.select("AccountID", F.col("stretches")[0]["start_date"].alias("first_day"), levels("stretches").alias("levels"))
    # No account is without a level; a plain inline would search twice, first to leave out empty lists.
    parts = parts.select("AccountID", "first_day", F.inline_outer("levels"))
    start = F.date_add("first_day", F.col("skipped"))
    found = parts.select(
        "AccountID",
        start.alias("start_date"),
        F.date_add(start, F.col("days").cast("int") - 1).alias("end_date"),
        rounded_mean(F.col("total"), F.col("days")).alias("level"),
    )
    before = F.lag("level").over(Window.partitionBy("AccountID").orderBy("start_date"))
    return found.withColumn("change", (F.col("level") - before).cast("decimal(16,2)"))
