"""Interest eligibility and payout calculation for the ledger.

An active day earns interest if its closing balance is above the minimum and the user's previous
active day, however long ago, had no outflow. A same-day outflow does not disqualify the day, and
payouts are never added to balances.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillbook.operators.history import FLAGGED_COLUMNS, HISTORY_COLUMNS
from tillbook.operators.rates import with_daily_rate
from tillbook.terms import STANDARD_TERMS, InterestTerms

PAYOUT_COLUMNS = [*HISTORY_COLUMNS, "interest_amount"]


def is_unmoved(prev_movement_col: str = "prev_movement") -> Column:
    """Return whether a flagged day follows a day with no outflow or is the user's first day."""
    return ~coalesce(prev_movement_col, lit(False))


def above_minimum(terms: InterestTerms, balance_col: str = "balance") -> Column:
    """Return whether a balance is strictly above the minimum. NaN compares as greater."""
    return col(balance_col) > terms.minimum_balance


def qualifies(
    terms: InterestTerms,
    balance_col: str = "balance",
    prev_movement_col: str = "prev_movement",
) -> Column:
    """Return whether a flagged day qualifies for interest."""
    return is_unmoved(prev_movement_col) & above_minimum(terms, balance_col)


def with_interest(
    balances: DataFrame, rates: DataFrame | None, terms: InterestTerms
) -> DataFrame:
    """Add ``daily_rate``, ``used_default`` and the ``interest_amount`` earned on ``balance``."""
    with_rates = with_daily_rate(balances, rates, terms)
    return with_rates.withColumn("interest_amount", expr("balance * daily_rate"))


def payouts(
    days: DataFrame,
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
) -> DataFrame:
    """Return one payout per qualifying day, with the balance and rate used to compute it.

    ``days`` is the output of ``flagged_days`` or ``with_movements_from_feed``.
    """
    payout_days = with_interest(days.where(qualifies(terms)), rates, terms)
    return payout_days.select(
        *HISTORY_COLUMNS, "daily_rate", "used_default", "interest_amount"
    )


def with_payout(
    days: DataFrame, rates: DataFrame | None, terms: InterestTerms
) -> DataFrame:
    """Add ``interest_amount`` to all flagged ``days``, with null for non-qualifying days."""
    payout_amount = when(qualifies(terms), col("interest_amount"))
    return with_interest(days, rates, terms).withColumn(
        "interest_amount", payout_amount
    )


def explain_qualification(
    days: DataFrame, terms: InterestTerms = STANDARD_TERMS
) -> DataFrame:
    """Return every flagged day with the results of its eligibility checks."""
    return days.select(
        *FLAGGED_COLUMNS,
        is_unmoved().alias("is_unmoved"),
        qualifies(terms).alias("qualifies")
    )
