"""Variants of the "interest on money that stays unmoved for 24 hours" rule, with comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    datediff,
    element_at,
    explode,
    floor,
    inline_outer,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from tillbook.functions.evaluation import evaluate_once
from tillbook.functions.money import Money, decimal_product
from tillbook.functions.nonfinite import is_finite
from tillbook.operators.calendar import fill_dates, latest
from tillbook.operators.history import (
    HISTORY_KEY,
    daily_changes,
    flagged_days,
    has_movement,
    is_unchanged_next_day,
    user_days,
    user_days_through_current,
    with_balance,
)
from tillbook.operators.interest import (
    PAYOUT_COLUMNS,
    above_minimum,
    is_unmoved,
    payouts,
    with_interest,
)
from tillbook.operators.rates import with_daily_rate
from tillbook.terms import STANDARD_TERMS, InterestTerms

# Compounded balances are doubles. Round them so floating-point error cannot push one above the
# minimum.
_COMPOUND_DECIMALS = 8


def calendar_day_payouts(
    feed: DataFrame,
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute payouts for active days, checking only the previous calendar day for outflows."""
    days = flagged_days(feed).withColumn("prev_movement", _had_outflow_previous_day())
    return payouts(days, rates, terms).select(*PAYOUT_COLUMNS)


def every_day_payouts(
    feed: DataFrame,
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
) -> DataFrame:
    """Apply the calendar-day rule to all days, so inactive wallets keep earning interest."""
    changes = daily_changes(feed, has_movement())
    active_days = with_balance(changes).withColumns(
        {"prev_movement": _had_outflow_previous_day(), "active_on": col("date")}
    )
    follows_outflow = col("has_movement") & (datediff("date", "active_on") == 1)
    days = fill_dates(active_days, "user_id", through=latest(changes)).withColumn(
        "prev_movement",
        when(col("carried"), follows_outflow).otherwise(col("prev_movement")),
    )
    return payouts(days, rates, terms).select(*PAYOUT_COLUMNS)


def lowest_balance_payouts(
    min_balances: DataFrame,
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute payouts on each wallet's lowest balance of every calendar day.

    ``min_balances`` is the output of ``intraday.daily_minimum_balances``.
    """
    eligible = with_interest(min_balances.where(above_minimum(terms)), rates, terms)
    return eligible.select(
        *HISTORY_KEY, col("balance").alias("held_balance"), "interest_amount"
    )


def compounded_payouts(
    days: DataFrame,
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute compound interest, where each payout earns interest and counts towards the minimum.

    Eligibility depends on all earlier payouts, so each user's flagged ``days`` are collected into
    an array and folded in date order. The array has at most one element per calendar day.
    """

    def exceeds_minimum(balance: Column) -> Column:
        minimum = terms.minimum_balance
        # Rounding is slow and only affects the result near the minimum.
        return (balance > minimum + 1) | (
            (balance > minimum - 1) & (F.round(balance, _COMPOUND_DECIMALS) > minimum)
        )

    def accrue_interest(acc: Column, day: Column) -> Column:
        accrued = element_at(acc, -1)
        balance = day["balance"] + accrued
        interest = when(
            exceeds_minimum(balance), balance * day["daily_rate"]
        ).otherwise(0.0)
        return array_append(acc, accrued + interest)

    wallets = (
        with_daily_rate(days.where(is_unmoved()), rates, terms)
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(struct("date", "balance", "daily_rate"))).alias(
                "day"
            )
        )
        .withColumn("earned_before", aggregate("day", array(lit(0.0)), accrue_interest))
    )
    balance = col("day.balance") + col("earned_before")
    interest = balance * col("day.daily_rate")
    return (
        wallets.select("user_id", inline_outer(arrays_zip("day", "earned_before")))
        .where(exceeds_minimum(balance))
        .select(
            "user_id",
            "day.date",
            balance.alias("balance"),
            interest.alias("interest_amount"),
            (col("earned_before") + interest).alias("interest_to_date"),
        )
    )


def to_whole_cents(payouts: DataFrame) -> DataFrame:
    """Round payouts down to whole cents, carrying the remainder to the user's next payout.

    Payouts on non-finite balances are excluded.
    """
    accrued = F.sum(decimal_product("balance", "daily_rate")).over(
        user_days_through_current()
    )
    whole_cents = floor("accrued_cents")
    prev_whole_cents = coalesce(lag(whole_cents).over(user_days()), lit(0))
    return (
        payouts.where(is_finite("balance"))
        .withColumn("accrued_cents", accrued * 100)
        .select(
            *HISTORY_KEY,
            (whole_cents - prev_whole_cents).try_cast("long").alias("paid_cents"),
            (col("accrued_cents") - whole_cents).cast("double").alias("carried_cents"),
        )
    )


def compare_unmoved_rules(
    days: DataFrame,
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
) -> DataFrame:
    """Group the flagged ``days`` above the minimum by which of three eligibility rules they meet."""
    rules = {
        "by_previous_row": is_unmoved(),
        "by_calendar_day": ~_had_outflow_previous_day(),
        "by_next_day": is_unchanged_next_day(),
    }
    evaluated_days = days.withColumns(rules).where(above_minimum(terms))
    return (
        with_interest(evaluated_days, rates, terms)
        .groupBy(*rules)
        .agg(
            count("*").alias("user_days"),
            count_distinct("user_id").alias("user_count"),
            Money.of("interest_amount").sum().double().alias("interest_total"),
        )
    )


def cost_by_minimum_balance(
    days: DataFrame,
    minimums: Sequence[int],
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
) -> DataFrame:
    """Compute payout count, user count and total interest per minimum balance in a single pass."""
    thresholds = lit(list(minimums))
    # Bucket each day by the highest threshold it exceeds and pre-aggregate, so only the aggregates
    # are exploded across the lower thresholds.
    bucket = coalesce(
        *(when(col("balance") > m, m) for m in sorted(minimums, reverse=True))
    )
    unmoved_days = with_interest(days.where(is_unmoved()), rates, terms)
    user_totals = (
        unmoved_days.where(col("balance") > min(minimums))
        .select("user_id", "interest_amount", evaluate_once(bucket.alias("cleared")))
        .groupBy("user_id", "cleared")
        .agg(count("*").alias("days"), F.sum("interest_amount").alias("interest"))
        .withColumn("threshold", explode(thresholds))
        .where(col("threshold") <= col("cleared"))
    )
    zero_totals = days.sparkSession.range(1).select(
        explode(thresholds).alias("threshold"), lit(0).alias("days")
    )
    return (
        user_totals.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.sum("days").alias("payout_rows"),
            count_distinct("user_id").alias("user_count"),
            Money.of("interest").sum().double().alias("interest_total"),
        )
    )


def _had_outflow_previous_day() -> Column:
    """Return a window predicate over flagged days: the previous calendar day had an outflow."""
    was_active_prev_day = lag("date").over(user_days()) == date_sub("date", 1)
    return (was_active_prev_day & lag("has_movement").over(user_days())).eqNullSafe(
        True
    )
