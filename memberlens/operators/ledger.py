"""Ledger checks: running-balance breaks and reversal chains.

Both follow rows in a per-account or per-link order without collecting a
group into one task:

* Running balances are compared with their predecessor inside *chunks* of a
  global range partitioning on (AccountID, TransactionDate, TransactionID).
  Range boundaries cut through a busy account, so no account - however many
  rows it has - lands in a single task.  The first row of each chunk takes its
  predecessor from the previous chunk's last row through a small per-chunk
  table.
* Reversal chains are resolved by pointer jumping (each round doubles the
  distance followed) over the linked rows only, and cancellation is decided
  level by level from the chain ends, both at once.  Rounds are cached, and
  written to the shared folder every few rounds.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions import order_key
from memberlens.session import materialize

log = logging.getLogger(__name__)


def running_balance_breaks(transactions: DataFrame, chunks: int | None = None) -> DataFrame:
    """(AccountID, checked_rows, breaks, first_break_id) per account.

    Over distinct rows with a date, amount and running balance, ordered by
    date then TransactionID, a row breaks when RunningBalance - Amount differs
    from the previous row's RunningBalance.  The first row never breaks.
    """
    spark = transactions.sparkSession
    chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = transactions.where(
        F.col("TransactionDate").isNotNull() & F.col("Amount").isNotNull() & F.col("RunningBalance").isNotNull()
    ).select("AccountID", "TransactionDate", "TransactionID", "Amount", "RunningBalance")

    order = ["TransactionDate", "TransactionID"]
    # Staged so that every use below sees the same chunk of each row,
    # whatever adaptive execution does to the range shuffle's partitions.
    ranged = materialize(
        rows.repartitionByRange(chunks, "AccountID", *order).withColumn("chunk", F.spark_partition_id())
    )
    in_chunk = Window.partitionBy("AccountID", "chunk").orderBy(*order)
    # Equal keys always share a range partition, so exact repeats are
    # neighbours in their chunk: keep the first of each run.
    distinct_rows = ranged.withColumn("prev_id", F.lag("TransactionID").over(in_chunk)).where(
        F.col("prev_id").isNull() | (F.col("prev_id") != F.col("TransactionID"))
    )
    linked = distinct_rows.withColumn("prev_balance", F.lag("RunningBalance").over(in_chunk))

    # One row per (account, chunk).  Only its first row needs the chunk before it.
    opening = F.col("RunningBalance") - F.col("Amount")
    is_break = opening != F.col("prev_balance")
    pieces = linked.groupBy("AccountID", "chunk").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_break).alias("inner_breaks"),
        F.min(F.when(is_break, F.struct(*order))).alias("first_inner_break"),
        F.min(F.struct(*order, opening.alias("opening"))).alias("head"),
        F.max(F.struct(*order, "RunningBalance")).alias("last"),
    )
    carried = F.lag("last.RunningBalance").over(Window.partitionBy("AccountID").orderBy("chunk"))
    pieces = pieces.withColumn("head_breaks", F.coalesce(F.col("head.opening") != carried, F.lit(False)))
    first_break = F.when(F.col("head_breaks"), F.struct(*[F.col(f"head.{c}") for c in order])).otherwise(F.col("first_inner_break"))
    return pieces.groupBy("AccountID").agg(
        F.sum("rows").alias("checked_rows"),
        F.sum(F.col("inner_breaks") + F.col("head_breaks").cast("long")).alias("breaks"),
        F.min(first_break).getField("TransactionID").alias("first_break_id"),
    )


def _links(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows as (node, link) and the links that name an existing row.

    Rows without a link never enter the join on the link, so the mass of
    unlinked rows cannot gather under a null key.
    """
    nodes = transactions.select(
        F.col("TransactionID").alias("node"), F.col("ReversalTransactionID").alias("link")
    ).dropDuplicates(["node"])
    ids = nodes.select(F.col("node").alias("target"))
    edges = (
        nodes.where(F.col("link").isNotNull())
        .join(ids, F.col("link") == F.col("target"), "inner")
        .select("node", F.col("target").alias("next"))
    )
    return nodes, edges


class _Rounds:
    """Keeps the state of an iterative job: each round's result is cached and
    counted in one job, and every ``checkpoint_every`` rounds it is written to
    the shared folder first, so a lost executor never replays more than a few
    rounds.
    """

    def __init__(self, checkpoint_every: int = 4):
        self.every = checkpoint_every
        self.number = 0
        self.current: DataFrame | None = None

    def keep(self, df: DataFrame, pending: Column) -> int:
        """Make ``df`` the current state; returns how many rows satisfy ``pending``."""
        self.number += 1
        if self.number % self.every == 0:
            df = materialize(df)
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        count = df.where(pending).count()
        if self.current is not None:
            self.current.unpersist()
        self.current = df
        return count

    def finish(self) -> DataFrame:
        """The last state, staged, with the round caches released."""
        final = materialize(self.current)
        self.current.unpersist()
        return final


def _jump_to_roots(edges: DataFrame) -> DataFrame:
    """Pointer jumping over the links: node -> (anc, dist, done).

    Each round doubles the distance followed; ``done`` rows have reached the
    row whose link is null or missing (``anc``) at distance ``dist``.  Rows
    still not done when a round changes nothing sit on or lead into a cycle.
    """
    targets = edges.select(F.col("next").alias("node")).distinct()
    terminal_targets = targets.join(edges.select("node"), on="node", how="left_anti").select(
        "node", F.col("node").alias("anc"), F.lit(0).cast("long").alias("dist"), F.lit(True).alias("done")
    )
    rounds = _Rounds()
    not_done = ~F.col("done")
    pending = rounds.keep(
        edges.select("node", F.col("next").alias("anc"), F.lit(1).cast("long").alias("dist"), F.lit(False).alias("done"))
        .unionByName(terminal_targets),
        not_done,
    )
    while pending:
        state = rounds.current
        step = state.select(
            F.col("node").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("dist").alias("dist2"),
            F.col("done").alias("done2"),
        )
        moved = state.where(not_done).join(step, on="anc", how="left").select(
            "node",
            F.col("anc2").alias("anc"),
            (F.col("dist") + F.col("dist2")).alias("dist"),
            F.col("done2").alias("done"),
        )
        still = rounds.keep(state.where(F.col("done")).unionByName(moved), not_done)
        if still == pending:
            break
        pending = still
    return rounds.finish()


def _decide_cancellation(edges: DataFrame) -> DataFrame:
    """node -> cancelled, decided from the chain ends inward.

    A row that nothing reverses stands; a row is cancelled when one of its
    reversals stands, and stands when all of them are cancelled.  Rows whose
    answer depends on a cycle stay undecided (null).
    """
    nodes = edges.select("node").unionByName(edges.select(F.col("next").alias("node"))).distinct()
    parents = edges.select(F.col("next").alias("node")).distinct().withColumn("is_parent", F.lit(True))
    rounds = _Rounds()
    undecided_rows = F.col("cancelled").isNull()
    undecided = rounds.keep(
        nodes.join(parents, on="node", how="left").select(
            "node", F.when(F.col("is_parent").isNull(), F.lit(False)).alias("cancelled")
        ),
        undecided_rows,
    )
    while undecided:
        status = rounds.current
        votes = (
            edges.join(status, on="node", how="inner")
            .groupBy(F.col("next").alias("node"))
            .agg(
                F.bool_or(F.col("cancelled") == F.lit(False)).alias("any_standing"),
                F.bool_and(F.col("cancelled").isNotNull()).alias("all_decided"),
            )
        )
        still = rounds.keep(
            status.join(votes, on="node", how="left").select(
                "node",
                F.coalesce(
                    F.col("cancelled"),
                    F.when(F.col("any_standing"), F.lit(True)).when(F.col("all_decided"), F.lit(False)),
                ).alias("cancelled"),
            ),
            undecided_rows,
        )
        if still == undecided:
            break
        undecided = still
    return rounds.finish()


def resolve_reversals(transactions: DataFrame) -> DataFrame:
    """(TransactionID, cancelled, depth, root_id) for every distinct transaction.

    Row R reverses T when R.ReversalTransactionID = T.TransactionID.  depth
    counts links followed until a row whose link is null or names a missing
    row, which is root_id.  T is cancelled when some row reversing T is itself
    not cancelled.  Rows on or leading into a cycle get nulls.

    Only linked rows are iterated on.  Following links to the roots and
    deciding cancellation do not depend on each other (an acyclic row's
    answer depends only on rows below it), so both run as concurrent jobs.
    """
    nodes, edges = _links(transactions)
    edges = materialize(edges)
    with ThreadPoolExecutor(max_workers=2) as pool:
        jumped = pool.submit(_jump_to_roots, edges)
        decided = pool.submit(_decide_cancellation, edges)
        state, status = jumped.result(), decided.result()

    linked = state.join(status, on="node", how="left").select(
        "node",
        F.when(F.col("done"), F.col("cancelled")).alias("cancelled"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
    )
    # Rows outside every chain: nothing links from them to an existing row.
    isolated = nodes.join(linked.select("node"), on="node", how="left_anti").select(
        "node", F.lit(False).alias("cancelled"), F.lit(0).cast("long").alias("depth"), F.col("node").alias("root_id")
    )
    return linked.unionByName(isolated).select(
        F.col("node").alias("TransactionID"), "cancelled", "depth", "root_id"
    )


def balance_reconciliation(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each account's CurrentBalance against the RunningBalance of its latest
    transaction (by date, then TransactionID, among rows with both).

    (AccountID, current_balance, last_running_balance, last_transaction_id,
    difference, status) with status 'match', 'mismatch', 'no_transactions'
    (no such row) or 'no_balance' (null CurrentBalance).  The balance trend
    feature assumes the two agree.  The latest row per account comes from a
    hash aggregate on a (date, id) sort key, so a busy account adds one
    partial row per task.
    """
    key = order_key(F.col("TransactionDate"), F.col("TransactionID"))
    latest = (
        transactions.where(F.col("TransactionDate").isNotNull() & F.col("RunningBalance").isNotNull())
        .groupBy("AccountID")
        .agg(
            F.max_by("RunningBalance", key).alias("last_running_balance"),
            F.max_by("TransactionID", key).alias("last_transaction_id"),
        )
    )
    joined = accounts.select("AccountID", F.col("CurrentBalance").alias("current_balance")).join(
        latest, on="AccountID", how="left"
    )
    difference = F.col("current_balance") - F.col("last_running_balance")
    status = (
        F.when(F.col("current_balance").isNull(), F.lit("no_balance"))
        .when(F.col("last_running_balance").isNull(), F.lit("no_transactions"))
        .when(difference == 0, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "AccountID", "current_balance", "last_running_balance", "last_transaction_id",
        difference.alias("difference"), status.alias("status"),
    )
