"""Balance levels against an exact search over all divisions of the days."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from memberlens import jobs
from memberlens.operators.balance_levels import balance_change_points, level_starts
from tests.conftest import data_dir


def squares(values):
    return sum(value * value for value in values) - Fraction(sum(values) ** 2, len(values))


def exact_starts(values, price=Fraction(1, 20)):
    """The best starts among all divisions of a short list of days."""
    whole = squares(values)
    choices = []
    for count in range(len(values)):
        for cuts in combinations(range(1, len(values)), count):
            bounds = [0, *cuts, len(values)]
            total = sum(squares(values[low:high]) + price * whole for low, high in zip(bounds, bounds[1:]))
            choices.append((total, count, bounds[:-1]))
    return min(choices)[2]


def exact_starts_long(values, price=Fraction(1, 20)):
    """The same by exact dynamic programming over single days."""
    whole, many = squares(values), len(values)
    sums, powers = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        powers.append(powers[-1] + value * value)
    best = {many: (Fraction(0), 0, [])}
    for low in range(many - 1, -1, -1):
        best[low] = min(
            (powers[high] - powers[low] - Fraction((sums[high] - sums[low]) ** 2, high - low) + price * whole + best[high][0], best[high][1] + 1, [low, *best[high][2]])
            for high in range(low + 1, many + 1)
        )
    return best[0][2]


def test_segments_are_the_best_of_all_divisions():
    chance = np.random.default_rng(5)
    for _ in range(150):
        days, cents = chance.integers(1, 4, 5), chance.choice([0, 100, 200, 700, -300], 5)
        values = [int(value) for value in np.repeat(cents, days)][:10]
        kept = np.diff(np.append(np.flatnonzero(np.append(True, np.diff(values) != 0)), len(values)))
        balances = np.array(values)[np.cumsum(kept) - kept]
        starts = (np.cumsum(kept) - kept)[level_starts(kept, balances, 0.05)]
        assert list(starts) == exact_starts(values) == exact_starts_long(values)


def plain_levels(rows, as_of, days=180):
    latest = {}
    for account, at, key, balance in rows:
        if at is not None and balance is not None and at.date() < as_of.date():
            latest.setdefault(account, {})
            latest[account][at.date()] = max(latest[account].get(at.date(), (datetime.min, 0, 0)), (at, key, balance))
    for account, closings in latest.items():
        first = as_of.date() - timedelta(days=days)
        held, values = None, []
        for day in sorted(closings):
            if day < first:
                held = closings[day][2]
        for day in (first + timedelta(days=n) for n in range(days)):
            held = closings[day][2] if day in closings else held
            if held is not None:
                values.append(int(held * 100))
        starts = exact_starts_long(values) if values else []
        before, origin = None, as_of.date() - timedelta(days=len(values))
        for low, high in zip(starts, [*starts[1:], len(values)]):
            level = (Decimal(sum(values[low:high])) / (100 * (high - low))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            yield account, origin + timedelta(days=low), origin + timedelta(days=high - 1), level, None if before is None else level - before
            before = level


@pytest.mark.parametrize("scale, accounts", [("odd", 40), ("sf0.001", 40)])
def test_levels_of_the_source_tables(spark, scale, accounts):
    """The job covers all accounts; the slow exact search repeats the first of them."""
    folder, as_of = data_dir(scale), datetime(2024, 1, 31, 2)
    found = [tuple(row) for row in jobs.balance_change_points(spark, folder).collect()]
    columns = "AccountID", "TransactionDate", "TransactionID", "RunningBalance"
    rows = [tuple(row) for row in spark.read.parquet(f"{folder}/txns_raw.parquet").select(*columns).collect()]
    checked = set(sorted({row[0] for row in found})[:accounts])
    expected = set(plain_levels([row for row in rows if row[0] in checked], as_of))
    assert len(found) == len({row[:2] for row in found})
    assert {row for row in found if row[0] in checked} == expected and expected


def test_one_move_and_an_idle_account(spark):
    rows = [
        (1, 1, datetime(2023, 1, 1), Decimal("100.00")),
        (1, 2, datetime(2024, 1, 21, 5), Decimal("5000.00")),
        (2, 3, datetime(2022, 1, 1), Decimal("7.00")),
        (3, 4, None, Decimal("7.00")),
        (3, 5, datetime(2024, 1, 31, 1), Decimal("7.00")),
    ]
    table = spark.createDataFrame(rows, "AccountID long, TransactionID long, TransactionDate timestamp, RunningBalance decimal(15,2)")
    found = sorted(map(tuple, balance_change_points(table, datetime(2024, 1, 31, 2)).collect()))
    begin, end = date(2023, 8, 4), date(2024, 1, 30)
    assert found == [
        (1, begin, date(2024, 1, 20), Decimal("100.00"), None),
        (1, date(2024, 1, 21), end, Decimal("5000.00"), Decimal("4900.00")),
        (2, begin, end, Decimal("7.00"), None),
    ]
    assert balance_change_points(table.limit(0), datetime(2024, 1, 31, 2)).count() == 0
