"""Ledger checks compared with plain-Python versions, on made-up and real rows."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from memberlens import jobs
from memberlens.operators.ledger import resolve_reversals, running_balance_breaks
from tests.conftest import data_dir


def py_breaks(rows):
    """rows: (AccountID, TransactionDate, TransactionID, Amount, RunningBalance)."""
    per_account = defaultdict(set)
    for r in rows:
        if r[1] is not None and r[3] is not None and r[4] is not None:
            per_account[r[0]].add(r)
    out = {}
    for account, items in per_account.items():
        ordered = sorted(items, key=lambda r: (r[1], r[2]))
        breaks = [cur for prev, cur in zip(ordered, ordered[1:]) if cur[4] - cur[3] != prev[4]]
        out[account] = (len(ordered), len(breaks), breaks[0][2] if breaks else None)
    return out


def test_breaks_follow_a_hot_account_across_chunks(spark):
    # Made-up ledger: one account holds most rows, with breaks, repeats and ties.
    start = datetime(2024, 1, 1)
    rows, balance = [], Decimal("100.00")
    for i in range(400):
        amount = Decimal(i % 7 - 3)
        balance += amount
        if i % 97 == 0:
            balance += Decimal("1.00")  # a break
        rows.append((1, start + timedelta(hours=i // 2), 1000 + i, amount, balance))
    rows += rows[10:20]  # exact repeats
    rows += [(2, start, 5, Decimal("1"), Decimal("1")), (2, start, 4, Decimal("1"), Decimal("3"))]
    df = spark.createDataFrame(rows, "AccountID long, TransactionDate timestamp, TransactionID long, Amount decimal(15,2), RunningBalance decimal(15,2)")
    got = {r[0]: (r[1], r[2], r[3]) for r in running_balance_breaks(df, chunks=7).collect()}
    assert got == py_breaks(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_breaks_on_real_rows(spark, scale):
    folder = data_dir(scale)
    raw = spark.read.parquet(f"{folder}/txns_raw.parquet").select(
        "AccountID", "TransactionDate", "TransactionID", "Amount", "RunningBalance").collect()
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.running_balance_breaks(spark, folder).collect()}
    assert got == py_breaks([tuple(r) for r in raw])


def py_reversals(pairs):
    """pairs: (TransactionID, ReversalTransactionID) of distinct rows."""
    link = dict(pairs)
    ids = set(link)
    nxt = {n: (l if l in ids else None) for n, l in link.items()}
    children = defaultdict(list)
    for n, l in nxt.items():
        if l is not None:
            children[l].append(n)
    walk = {}
    for n in ids:
        seen, cur, depth = set(), n, 0
        while nxt[cur] is not None and cur not in seen:
            seen.add(cur)
            cur, depth = nxt[cur], depth + 1
        walk[n] = None if nxt[cur] is not None else (depth, cur)

    memo = {}

    def cancelled(n):
        if n not in memo:
            memo[n] = any(not cancelled(c) for c in children[n])
        return memo[n]

    return {n: (None, None, None) if walk[n] is None else (cancelled(n), walk[n][0], walk[n][1]) for n in ids}


def test_reversal_chains_cycles_and_dangling_links(spark):
    # Made-up links: a 3-deep chain, a fork, a dangling link, a 2-cycle with a tail, a self-link.
    pairs = [(1, None), (2, 1), (3, 2), (4, 3), (5, 1), (6, 99), (7, 8), (8, 7), (9, 7), (10, 10), (11, None), (12, 11), (13, 11)]
    df = spark.createDataFrame(pairs + pairs[:3], "TransactionID long, ReversalTransactionID long")
    got = {r[0]: (r[1], r[2], r[3]) for r in resolve_reversals(df).collect()}
    assert got == py_reversals(pairs)
    assert got[1] == (True, 0, 1) and got[3] == (True, 2, 1) and got[4] == (False, 3, 1)
    assert got[7] == (None, None, None) and got[9] == (None, None, None) and got[10] == (None, None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reversals_on_real_rows(spark, scale):
    folder = data_dir(scale)
    raw = spark.read.parquet(f"{folder}/txns_raw.parquet").select("TransactionID", "ReversalTransactionID").distinct().collect()
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.reversal_resolution(spark, folder).collect()}
    assert got == py_reversals([tuple(r) for r in raw])
