"""Intraday balances. Rows with the same timestamp are always applied together.

A regular wallet needs one window. A hot wallet (see ``split_hot_keys``) may have far more rows than
one task can sort, so it is aggregated by timestamp and bucketed by minute: one window runs within
each minute, and another over the per-minute totals.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    least,
    max_by,
    min_by,
    row_number,
    when,
)

from tillbook.functions import utc
from tillbook.functions.money import Money, with_window_total
from tillbook.operators.calendar import fill_dates
from tillbook.operators.history import HISTORY_KEY, user_days
from tillbook.operators.skew import group_sizes, salted_join, split_hot_keys
from tillbook.sources.scratch import materialize

MINUTE_KEY = ["user_id", "minute"]
_INSTANT_KEY = ["user_id", "event_time"]


def earlier_minutes() -> WindowSpec:
    """Return a window over a user's minutes preceding the current minute."""
    window = Window.partitionBy("user_id").orderBy("minute")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_minute_running_totals(changes: DataFrame, *order_cols: str) -> DataFrame:
    """Add ``minute`` and, within it, the row number ``place`` and running total ``so_far``."""
    window = Window.partitionBy(*MINUTE_KEY).orderBy(*order_cols)
    return (
        changes.withColumn("minute", utc.period_number("event_time", utc.MINUTE))
        .withColumn("so_far", Money.col("change").sum_over(window))
        .withColumn("place", row_number().over(window))
    )


def minute_balances(running_totals: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the output of :func:`with_minute_running_totals` to one row per user and minute.

    ``change`` and ``opening`` are :class:`Money`; ``lowest`` and ``closing`` are doubles.
    """
    change = Money.col("change")
    opening = Money.col("opening")
    return (
        running_totals.groupBy(*MINUTE_KEY)
        .agg(
            change.sum().alias("change"),
            min_by("so_far", Money.col("so_far").double()).alias("dip"),
            *aggregates,
        )
        .withColumn("before", change.sum_over(earlier_minutes()))
        .select("*", Money.col("before").or_zero().alias("opening"))
        .withColumn("lowest", (opening + Money.col("dip")).double())
        .withColumn("closing", (opening + change).double())
    )


def balance_after_each_row(
    feed: DataFrame, sized_by: DataFrame | None = None, crowded_rows: int | None = None
) -> DataFrame:
    """Return each feed row with ``balance_after``, the balance after all rows at its timestamp."""
    transactions = feed.select(*_INSTANT_KEY, "cdc_sequence_num", "amount")
    regular_df, hot_df = split_hot_keys(transactions, crowded_rows, sized_by)
    if hot_df is None:
        return _with_balance_after(regular_df)
    timestamp_totals = materialize(_aggregate_by_timestamp(hot_df), "instants")
    running_totals = with_minute_running_totals(timestamp_totals, "event_time")
    opening_balances = minute_balances(running_totals).select(*MINUTE_KEY, "opening")
    balances = running_totals.join(opening_balances, MINUTE_KEY).select(
        *_INSTANT_KEY,
        (Money.col("opening") + Money.col("so_far")).double().alias("balance_after"),
    )
    hot_df = salted_join(hot_df, balances, _INSTANT_KEY, sizes=timestamp_totals)
    return _with_balance_after(regular_df).unionByName(hot_df)


def daily_minimum_balances(
    feed: DataFrame, sized_by: DataFrame | None = None, crowded_rows: int | None = None
) -> DataFrame:
    """Return each wallet's lowest ``balance`` per calendar day, from its first to the feed's last.

    The opening balance is included, so the result is the amount held for the full 24 hours.
    """
    regular_df, hot_df = split_hot_keys(feed, crowded_rows, sized_by)
    last_date = feed.agg(F.max("event_date")).scalar()
    balance = col("balance_after")
    balances = _with_balance_after(regular_df).withColumns(
        {"lowest": balance, "closing": balance}
    )
    min_balances = _min_balance_per_day(balances, last_date)
    if hot_df is None:
        return min_balances
    running_totals = with_minute_running_totals(
        _aggregate_by_timestamp(hot_df), "event_time"
    )
    minutes = minute_balances(running_totals, F.min("event_time").alias("event_time"))
    return min_balances.unionByName(_min_balance_per_day(minutes, last_date))


def account_balances(feed: DataFrame, as_of: Column) -> DataFrame:
    """Return each account's balance and its owner's total wallet balance at time ``as_of``."""
    accounts = materialize(
        feed.where(col("event_time") <= as_of)
        .groupBy("user_id", "account_id")
        .agg(
            Money.of("amount").sum().alias("total"),
            count("*").alias("row_count"),
            F.max("event_time").alias("last_event_time"),
        ),
        "accounts",
    )
    total = Money.col("total")
    # Use a join instead of a window because the number of accounts per user is unbounded.
    wallets = accounts.groupBy("user_id").agg(
        total.sum().double().alias("wallet_balance")
    )
    return salted_join(
        accounts, wallets, ["user_id"], group_sizes(accounts, "user_id")
    ).select(
        "user_id",
        "account_id",
        total.double().alias("account_balance"),
        "row_count",
        "last_event_time",
        "wallet_balance",
    )


def _with_balance_after(feed: DataFrame) -> DataFrame:
    window = Window.partitionBy("user_id").orderBy("event_time")
    return with_window_total(feed, "balance_after", Money.of("amount"), window)


def _aggregate_by_timestamp(feed: DataFrame) -> DataFrame:
    return feed.groupBy(*_INSTANT_KEY).agg(
        Money.of("amount").sum().alias("change"), count("*").alias("rows")
    )


def _min_balance_per_day(intervals: DataFrame, last_date: Column) -> DataFrame:
    """Roll up per-interval ``lowest`` and ``closing`` balances to a minimum per calendar day."""
    days = intervals.groupBy(
        "user_id", utc.to_utc_date("event_time").alias("date")
    ).agg(
        F.min("lowest").alias("lowest"),
        max_by("closing", "event_time").alias("closing"),
    )
    opening = lag("closing", default=0.0).over(user_days())
    days = days.withColumn("lowest", least("lowest", opening))
    min_balance = when(col("carried"), col("closing")).otherwise(col("lowest"))
    filled_days = fill_dates(days, "user_id", through=last_date)
    return filled_days.select(*HISTORY_KEY, min_balance.alias("balance"))
