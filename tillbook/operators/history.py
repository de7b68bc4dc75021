"""Daily wallet balances and the outflow flags that determine interest eligibility.

The feed is aggregated by user and day before any window is applied. This avoids skew: even a wallet
with a third of the feed's rows contributes only one row per day to the window.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from tillbook.functions.money import Money, with_window_total
from tillbook.operators.calendar import fill_dates, latest
from tillbook.terms import OUTFLOW_TYPES, STANDARD_TERMS, InterestTerms

HISTORY_KEY = ["user_id", "date"]
HISTORY_COLUMNS = [*HISTORY_KEY, "balance"]
FLAGGED_COLUMNS = [*HISTORY_COLUMNS, "has_movement", "prev_movement"]
# Matches the :func:`changed_days` rows that are new or have a different balance.
BALANCE_DIFFERS = "balance IS DISTINCT FROM old_balance"


def user_days() -> WindowSpec:
    """Return a window partitioned by user and ordered by date."""
    return Window.partitionBy("user_id").orderBy("date")


def user_days_through_current() -> WindowSpec:
    """Return a window over a user's rows up to and including the current row."""
    return user_days().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def user_days_before_current() -> WindowSpec:
    """Return a window over a user's rows preceding the current row."""
    return user_days().rowsBetween(Window.unboundedPreceding, -1)


def is_outflow() -> Column:
    """Return whether a feed row is an outflow, or null if its transaction type is null."""
    return col("transaction_type").isin(*OUTFLOW_TYPES)


def has_movement() -> Column:
    """Return an aggregate expression for whether a group of feed rows contains an outflow."""
    return coalesce(bool_or(is_outflow()), lit(False)).alias("has_movement")


def aggregate_by_user_day(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Group the feed by user and active day and apply the given aggregates."""
    return feed.groupBy("user_id", expr("date(event_date) AS date")).agg(*aggregates)


def daily_changes(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each active day's net ``change`` (as :class:`Money`) and any extra aggregates.

    The result is partitioned by user, so downstream per-user windows need no further shuffle.
    """
    change = Money.of("amount").sum().alias("change")
    return aggregate_by_user_day(feed, change, *aggregates).repartition("user_id")


def with_balance(changes: DataFrame) -> DataFrame:
    """Add the closing ``balance`` to the output of :func:`daily_changes`."""
    return with_window_total(
        changes, "balance", Money.col("change"), user_days_through_current()
    )


def wallet_history(feed: DataFrame) -> DataFrame:
    """Return each user's closing balance per active day. Signs come from the amounts alone."""
    return with_balance(daily_changes(feed)).select(*HISTORY_COLUMNS)


def net_change_per_day(feed: DataFrame) -> DataFrame:
    """Sum the signed amounts per user and active day."""
    return aggregate_by_user_day(
        feed, Money.of("amount").sum().double().alias("daily_change")
    )


def movement_days(feed: DataFrame) -> DataFrame:
    """Count outflows per user and day, omitting days without any."""
    return aggregate_by_user_day(
        feed.where(is_outflow()), count("*").alias("movements")
    )


def with_previous_movement(days: DataFrame) -> DataFrame:
    """Add ``prev_movement``: ``has_movement`` of the user's previous row, null on the first."""
    return days.withColumn("prev_movement", lag("has_movement").over(user_days()))


def flagged_days(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return :func:`daily_changes` with ``balance``, ``has_movement`` and ``prev_movement``.

    The balance and movement flags share one aggregation and one window, which avoids a join.
    """
    return with_previous_movement(
        with_balance(daily_changes(feed, has_movement(), *aggregates))
    )


def flagged_days_from(feed: DataFrame, start_date: datetime.date) -> DataFrame:
    """Return the :func:`flagged_days` rows on or after ``start_date``.

    A user's earlier rows are aggregated into one day, so the shuffle does not grow with history.
    """
    day_before_start = date_sub(lit(start_date), 1)
    clamped = feed.withColumns(
        {
            "booked_on": col("event_date"),
            "event_date": greatest("event_date", day_before_start),
        }
    )
    last_outflow_date = F.max(when(is_outflow(), col("booked_on")))
    ends_with_outflow = last_outflow_date.eqNullSafe(F.max("booked_on")).alias(
        "has_movement"
    )
    days = with_previous_movement(
        with_balance(daily_changes(clamped, ends_with_outflow))
    )
    return days.where(col("date") >= start_date).select(*FLAGGED_COLUMNS)


def with_movements_from_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Add movement flags to a history that was not built from this feed.

    Outflows on dates missing from the history are ignored.
    """
    return with_movements(history, movement_days(feed))


def with_movements(history: DataFrame, movements: DataFrame) -> DataFrame:
    """Add movement flags to a history, given the distinct (user, date) pairs with an outflow."""
    days = (
        history.select("user_id", col("date").cast("date"), "balance")
        .join(
            movements.select(*HISTORY_KEY, lit(True).alias("moved")),
            HISTORY_KEY,
            "left",
        )
        .select(*HISTORY_COLUMNS, isnotnull("moved").alias("has_movement"))
    )
    return with_previous_movement(days)


def forward_fill_balances(feed: DataFrame) -> DataFrame:
    """Forward-fill daily balances from each user's first active day to the end of the feed."""
    changes = daily_changes(feed)
    days = fill_dates(with_balance(changes), "user_id", through=latest(changes))
    return days.select(*HISTORY_COLUMNS, (~col("carried")).alias("active"))


def is_unchanged_next_day() -> Column:
    """Return a window predicate: the next calendar day is inactive or has the same balance."""
    window = user_days()
    is_active_next_day = lead("date").over(window).eqNullSafe(date_add("date", 1))
    return ~is_active_next_day | (lead("balance").over(window) == col("balance"))


def stable_balances(
    history: DataFrame, terms: InterestTerms = STANDARD_TERMS
) -> DataFrame:
    """Return history rows whose balance exceeds the minimum and is unchanged 24 hours later."""
    return (
        history.withColumn("stable", is_unchanged_next_day())
        .where(col("stable") & (col("balance") > terms.minimum_balance))
        .select("user_id", "balance", "date")
    )


def initial_changed_days(feed: DataFrame) -> DataFrame:
    """Return the equivalent of :func:`changed_days` for an initial load into an empty history."""
    return flagged_days(feed).selectExpr(
        *FLAGGED_COLUMNS,
        "change",
        "double(NULL) AS old_balance",
        "boolean(NULL) AS old_prev_movement",
        "true AS delivered",
    )


def changed_days(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the :func:`flagged_days` rows to upsert into ``stored`` for new :func:`daily_changes`.

    A change can have any date, and affects that day and the user's later days. Balances are
    recomputed from the exact daily sums. Each row also includes ``old_balance`` (null for inserts),
    ``old_prev_movement`` and ``delivered``, which is true if new feed rows arrived for that day.
    """
    merged = (
        stored.select(*FLAGGED_COLUMNS, "change")
        .unionByName(changes, allowMissingColumns=True)
        .repartition("user_id")
        .groupBy(*HISTORY_KEY)
        .agg(
            Money.col("change").sum().alias("change"),
            F.max("has_movement").alias("has_movement"),
            F.max("balance").alias("old_balance"),
            F.max("prev_movement").alias("old_prev_movement"),
            bool_or(isnull("balance")).alias("delivered"),
        )
    )
    return (
        with_previous_movement(with_balance(merged))
        .where(
            f"delivered OR {BALANCE_DIFFERS} OR NOT prev_movement <=> old_prev_movement"
        )
        .select(
            *FLAGGED_COLUMNS, "change", "old_balance", "old_prev_movement", "delivered"
        )
    )
