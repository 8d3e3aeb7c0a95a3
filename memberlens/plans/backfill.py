"""Features of many past runs in one pass, as each run would have built them.

Every run of the range happens at the same time of day.  It sees members and
accounts in the state they were in then, and only transactions and logins that had been
loaded.  Medians are taken per run.

Runs are numbered, and every member and account key carries the number of its run.
So the feature operators treat each run's members as members of their own, and all
runs are built by one set of jobs, however many there are.

The transactions are scanned once.  They are reduced to partials per (AccountID,
MemberID) and three day buckets:

* ``utc_day`` - the UTC date; the 90- and 180-day extract windows start at
  midnight, so they are whole buckets;
* ``run_day`` - the date of (TransactionDate - run time of day); the 30- and
  60-day swipe windows are measured from the run instant, which is midnight
  of this shifted calendar;
* ``seen_day`` - the first run day whose run instant is at or after the load
  time.

Each run then adds up the partials inside its windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.config import (
    DIRECT_DEPOSIT_PATTERN,
    FEATURE_COLUMNS,
    FLAG_FEATURES,
    LOGIN_WINDOW_DAYS,
    LONG_LOOKBACK_DAYS,
    NSF_PATTERN,
    NUMERIC_FEATURES,
    OUTPUT_COLUMNS,
    SHORT_LOOKBACK_DAYS,
    SWIPE_WINDOW_DAYS,
)
from memberlens.functions import feature_date_stamp, order_key, pattern_found, pulled_at_stamp, utc_date
from memberlens.functions.columns import MICROS_PER_DAY
from memberlens.operators.extract import is_active_member, is_not_reversed, is_open_account, owned_by_non_test_member
from memberlens.operators.features import extracted_feature_inputs, extracted_pairs
from memberlens.operators.impute import exact_medians
from memberlens.plans.member_features import assemble
from memberlens.session import materialize

DEFAULT_RUN_TIME = time(2, 0)


def run_instants(start: date, end: date, run_time: time = DEFAULT_RUN_TIME) -> list[datetime]:
    """One run instant per day from ``start`` to ``end`` inclusive (UTC)."""
    days = (end - start).days
    return [datetime.combine(start + timedelta(days=i), run_time, tzinfo=timezone.utc) for i in range(days + 1)]


def _shifted(ts: Column, run_time: time) -> Column:
    offset = (run_time.hour * 3600 + run_time.minute * 60 + run_time.second) * 1_000_000 + run_time.microsecond
    return F.timestamp_micros(F.unix_micros(ts.cast("timestamp")) - F.lit(offset))


def _first_run_day(loaded: Column, run_time: time) -> Column:
    """The first day whose run instant is at or after ``loaded``."""
    shifted = _shifted(loaded, run_time)
    day = utc_date(shifted)
    on_midnight = F.pmod(F.unix_micros(shifted), F.lit(MICROS_PER_DAY)) == 0
    return F.when(on_midnight, day).otherwise(F.date_add(day, 1))


def daily_partials(
    transactions: DataFrame, first: date, last: date, run_time: time = DEFAULT_RUN_TIME, nsf_pattern: str = NSF_PATTERN
) -> DataFrame:
    """One scan of the transactions every day of [first, last] can see, reduced
    per (AccountID, MemberID, utc_day, run_day, seen_day)."""
    earliest = datetime.combine(first - timedelta(days=LONG_LOOKBACK_DAYS), time(0), tzinfo=timezone.utc)
    date_col = F.col("TransactionDate")
    key = order_key(date_col, F.col("TransactionID"))
    credit = F.col("Amount") > F.lit(0)
    ach = F.coalesce(F.col("ChannelCode") == F.lit("ACH"), F.lit(False))
    payroll = pattern_found(F.col("Description"), DIRECT_DEPOSIT_PATTERN)
    pos_debit = (F.col("Amount") < F.lit(0)) & (F.col("ChannelCode") == F.lit("POS"))
    balance_key = F.when(F.col("RunningBalance").isNotNull(), key)
    amount_key = F.when(F.col("Amount").isNotNull(), key)
    window = transactions.where((date_col >= F.lit(earliest)) & is_not_reversed())
    return window.groupBy(
        "AccountID",
        "MemberID",
        utc_date(date_col).alias("utc_day"),
        utc_date(_shifted(date_col, run_time)).alias("run_day"),
        _first_run_day(F.col("CreatedDate"), run_time).alias("seen_day"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.coalesce(credit & (ach | payroll), F.lit(False))).alias("direct_deposit"),
        F.count_if(pattern_found(F.col("Description"), nsf_pattern)).alias("nsf"),
        F.count_if(pos_debit).alias("swipes"),
        F.min(balance_key).alias("first_balance_key"),
        F.min_by("RunningBalance", balance_key).alias("first_balance"),
        F.min(amount_key).alias("first_amount_key"),
        F.min_by("Amount", amount_key).alias("first_amount"),
    )


def of_runs(instants: list[datetime], holds: Callable[[Column], Column]) -> Column:
    """One row for each run whose instant fulfils the condition: the run's number."""
    runs = F.array(*(F.struct(F.lit(n).alias("run"), F.lit(at).alias("at")) for n, at in enumerate(instants)))
    return F.explode(F.transform(F.filter(runs, lambda run: holds(run["at"])), lambda run: run["run"]))


def run_key(key: str) -> Column:
    """A key that tells apart the same member or account in different runs; null stays null."""
    return F.when(F.col(key).isNotNull(), F.struct("run", F.col(key).alias("id"))).alias(key)


def _per_run(values: list) -> Column:
    """The value of the row's own run."""
    return F.get(F.array(*map(F.lit, values)), F.col("run"))


def states_by_run(changes: DataFrame, key: str, instants: list[datetime]) -> DataFrame:
    """The last state of every row of a table at each run, from its change history.

    A state holds from ChangedAt until the next one; of changes at one instant the
    greatest ChangeID is the last.  A change loaded twice holds for no time the first time.
    """
    until = F.lead("ChangedAt").over(Window.partitionBy(key).orderBy("ChangedAt", "ChangeID"))
    states = changes.withColumn("until", until)
    return states.withColumn("run", of_runs(instants, lambda at: (at >= F.col("ChangedAt")) & (F.col("until").isNull() | (at < F.col("until")))))


def pairs_by_run(partials: DataFrame, instants: list[datetime], loaded_by_run: bool = True) -> DataFrame:
    """The per-pair activity of every run, rolled up from the partials."""
    seen = partials.withColumn(
        "run",
        of_runs(
            instants,
            lambda at: (F.col("utc_day") >= F.date_sub(at.cast("date"), LONG_LOOKBACK_DAYS))
            & (F.lit(not loaded_by_run) | (F.col("seen_day") <= at.cast("date"))),
        ),
    )
    day = _per_run([at.date() for at in instants])
    in_short = F.col("utc_day") >= F.date_sub(day, SHORT_LOOKBACK_DAYS)
    recent = F.col("run_day") >= F.date_sub(day, SWIPE_WINDOW_DAYS)
    earlier = (F.col("run_day") >= F.date_sub(day, 2 * SWIPE_WINDOW_DAYS)) & ~recent

    def short(column: str) -> Column:
        return F.when(in_short, F.col(column))

    return seen.groupBy(run_key("AccountID"), run_key("MemberID")).agg(
        F.coalesce(F.sum(short("rows")), F.lit(0)).alias("rows_short"),
        F.coalesce(F.max(short("direct_deposit")), F.lit(False)).alias("direct_deposit"),
        F.sum("nsf").alias("nsf_long"),
        F.coalesce(F.sum(short("nsf")), F.lit(0)).alias("nsf_short"),
        F.coalesce(F.sum(F.when(in_short & recent, F.col("swipes"))), F.lit(0)).alias("swipes_recent"),
        F.coalesce(F.sum(F.when(in_short & earlier, F.col("swipes"))), F.lit(0)).alias("swipes_prior"),
        F.min(short("first_balance_key")).alias("first_balance_key"),
        F.min_by(short("first_balance"), short("first_balance_key")).alias("first_balance"),
        F.min(short("first_amount_key")).alias("first_amount_key"),
        F.min_by(short("first_amount"), short("first_amount_key")).alias("first_amount"),
    )


def logins_by_run(login_loads: DataFrame, instants: list[datetime]) -> DataFrame:
    """Logins of the 90 days before each run that had been loaded by then."""
    since = F.expr(f"INTERVAL {LOGIN_WINDOW_DAYS * 24} HOURS")
    counted = of_runs(instants, lambda at: (F.col("LoadedAt") <= at) & (F.col("LoginDate") >= at - since))
    return login_loads.withColumn("run", counted).groupBy(run_key("MemberID")).agg(F.count(F.lit(1)).alias("login_freq_90d"))


def features_of_runs(
    members: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    instants: list[datetime],
    login_loads: DataFrame | None = None,
    loaded_by_run: bool = True,
) -> DataFrame:
    """The filled and stamped features of every run, in one pass.

    ``members`` and ``accounts`` hold the rows known at each run, with its number in ``run``.
    All instants have the same time of day.
    """
    days, run_time = [at.date() for at in instants], instants[0].time()
    partials = daily_partials(transactions, min(days), max(days), run_time)
    members = members.withColumn("MemberID", run_key("MemberID"))
    accounts = accounts.withColumns({"AccountID": run_key("AccountID"), "MemberID": run_key("MemberID")})
    parts = extracted_feature_inputs(
        members.where(is_active_member()),
        owned_by_non_test_member(accounts.where(is_open_account()), members),
        extracted_pairs(pairs_by_run(partials, instants, loaded_by_run), members),
        None,
        instants[0],
        ["nsf"],
    )
    if login_loads is not None:
        parts = replace(parts, logins=logins_by_run(login_loads, instants))
    as_of = F.get(F.array(*map(F.lit, instants)), F.col("MemberID.run"))
    before = assemble(parts, as_of).select("MemberID.run", F.col("MemberID.id").alias("MemberID"), *FEATURE_COLUMNS)
    return _filled_by_run(materialize(before), instants).select(*OUTPUT_COLUMNS)


def _filled_by_run(before: DataFrame, instants: list[datetime]) -> DataFrame:
    """Fill each run's nulls with its own exact medians; every run's column counts as a column of its own."""
    runs = range(len(instants))
    apart = before.select(*(F.when(F.col("run") == n, F.col(c)).alias(f"{c}_{n}") for c in NUMERIC_FEATURES for n in runs))
    medians = exact_medians(apart, apart.columns)
    fills = {c: F.coalesce(F.col(c), _per_run([medians[f"{c}_{n}"] for n in runs]).cast("double")) for c in NUMERIC_FEATURES}
    fills |= {c: F.coalesce(F.col(c), F.lit(False)) for c in FLAG_FEATURES}
    stamps = {"feature_date": _per_run(list(map(feature_date_stamp, instants))), "pulled_at": _per_run(list(map(pulled_at_stamp, instants)))}
    return before.withColumns(fills | stamps)


def backfill_member_features(
    members: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    start: date,
    end: date,
    run_time: time = DEFAULT_RUN_TIME,
    loaded_by_run: bool = True,
) -> DataFrame:
    """Feature rows of every day in [start, end] from tables that hold present states only.

    Each day sees the members and accounts that existed (those without a CreatedDate always
    did) as they are now.  ``backfill_from_changes`` sees them as they were.
    """
    instants = run_instants(start, end, run_time)
    existing = of_runs(instants, lambda at: F.col("CreatedDate").isNull() | (F.col("CreatedDate") <= at))
    tables = (table.withColumn("run", existing) for table in (members, accounts))
    return features_of_runs(*tables, transactions, instants, loaded_by_run=loaded_by_run)


def backfill_from_changes(
    member_changes: DataFrame, account_changes: DataFrame, transactions: DataFrame, instants: list[datetime], login_loads: DataFrame | None = None
) -> DataFrame:
    """Feature rows of every run instant, from what was known then (all at one time of day)."""
    members, accounts = states_by_run(member_changes, "MemberID", instants), states_by_run(account_changes, "AccountID", instants)
    return features_of_runs(members, accounts, transactions, instants, login_loads)


def churn_training_set(
    member_changes: DataFrame, account_changes: DataFrame, transactions: DataFrame, login_loads: DataFrame, instants: list[datetime], days: int = 7
) -> DataFrame:
    """Features as known at each instant, with ``churned``: whether the member's status became closed within ``days``.

    A closure that was undone later counts as well.
    """
    features = backfill_from_changes(member_changes, account_changes, transactions, instants, login_loads)
    horizon = F.expr(f"INTERVAL {days * 24} HOURS")
    closed = member_changes.where(F.col("MembershipStatus") == "C")
    left = closed.withColumn("run", of_runs(instants, lambda at: (F.col("ChangedAt") > at) & (F.col("ChangedAt") <= at + horizon)))
    left = left.select("MemberID", _per_run(list(map(feature_date_stamp, instants))).alias("feature_date"), F.lit(True).alias("churned")).distinct()
    joined = features.join(left, ["MemberID", "feature_date"], "left")
    return joined.select(*OUTPUT_COLUMNS, F.coalesce("churned", F.lit(False)).alias("churned"))
