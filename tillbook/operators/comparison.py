"""Compare two versions or replicas of a table, or a ledger's history and transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillbook.functions.money import Money
from tillbook.functions.nonfinite import is_finite
from tillbook.operators.history import HISTORY_KEY, user_days, with_movements
from tillbook.operators.interest import with_payout
from tillbook.operators.skew import repeat_rows
from tillbook.operators.versions import DELETE, INSERT
from tillbook.terms import STANDARD_TERMS, InterestTerms


def diff_row_counts(
    old: DataFrame, new: DataFrame, ignore_cols: Sequence[str] = ()
) -> DataFrame:
    """Return distinct rows whose counts differ, with ``surplus`` as the new count minus the old.

    ``ignore_cols`` are not compared; their values come from the side with more occurrences.
    """
    count_diff = F.sum("side")
    passthrough_cols = (
        when(count_diff > 0, max_by(name, "side"))
        .otherwise(min_by(name, "side"))
        .alias(name)
        for name in ignore_cols
    )
    return (
        new.withColumn("side", lit(1))
        .unionByName(old.withColumn("side", lit(-1)))
        .groupBy(*new.drop(*ignore_cols).columns)
        .agg(count_diff.alias("surplus"), *passthrough_cols)
        .where(col("surplus") != 0)
    )


def diff_rows(
    old: DataFrame, new: DataFrame, ignore_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the inserts and deletes that turn ``old`` into ``new``, without a primary key.

    Duplicates are significant: a row with two more occurrences in ``new`` is inserted twice.
    """
    change_type = (
        when(col("surplus") > 0, INSERT).otherwise(DELETE).alias("change_type")
    )
    changes = repeat_rows(diff_row_counts(old, new, ignore_cols), F.abs("surplus"))
    return changes.select(*new.columns, change_type)


def reconcile(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Count the replica's matching, differing, missing and surplus history rows per date."""
    joined = source.select(*HISTORY_KEY, struct("balance").alias("source")).join(
        replica.select(*HISTORY_KEY, struct("balance").alias("copy")),
        HISTORY_KEY,
        "full",
    )
    counts = joined.groupBy("date").agg(
        count_if(col("source") == col("copy")).alias("matching"),
        count_if(col("source") != col("copy")).alias("differing"),
        count_if(isnull("copy")).alias("missing"),
        count_if(isnull("source")).alias("surplus"),
    )
    return counts.withColumn(
        "in_sync", greatest("differing", "missing", "surplus") == 0
    )


def audit_ledger(
    history: DataFrame,
    transactions: DataFrame,
    movements: DataFrame,
    rates: DataFrame | None = None,
    terms: InterestTerms = STANDARD_TERMS,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Audit transactions against the history and interest terms; count users per date and finding.

    ``movements`` lists the users and dates with an outflow. A day's transactions must sum to its
    balance change plus the expected payout. If they match the balance change alone, the payout is
    missing. An extra payout, whether duplicated or paid on an ineligible day, is undue. Days with
    non-finite amounts cannot be checked and do not fail the audit.
    """
    daily_totals = transactions.groupBy(*HISTORY_KEY).agg(
        Money.of("interest_amount").sum().alias("booked")
    )
    daily_balances = with_payout(
        with_movements(history, movements), rates, terms
    ).withColumn("opening", lag("balance", default=0.0).over(user_days()))
    actual_payout = Money.of("opening") + Money.col("booked") - Money.of("balance")
    expected_payout = coalesce("interest_amount", lit(0.0))
    # Balances are stored as doubles (15 significant digits), so scale the tolerance with them.
    max_error = tolerance + 1e-15 * (F.abs("opening") + F.abs("balance"))
    checks = {
        "only_in_history": isnull("booked"),
        "only_in_transactions": isnull("balance"),
        "not_finite": ~is_finite(max_error + expected_payout),
        "agreeing": F.abs(col("paid") - expected_payout) <= max_error,
        "missing_payouts": F.abs("paid") <= max_error,
        "undue_payouts": F.abs(expr("paid - balance * daily_rate") - expected_payout)
        <= max_error,
        "disagreeing": lit(True),
    }
    finding = coalesce(*(when(condition, name) for name, condition in checks.items()))
    return (
        daily_balances.join(daily_totals, HISTORY_KEY, "full")
        .withColumn("paid", expr(actual_payout.rough_sql()))
        .withColumn("finding", finding)
        .groupBy("date")
        .agg(
            *(count_if(col("finding") == name).alias(name) for name in sorted(checks)),
            bool_and(col("finding").isin("agreeing", "not_finite")).alias("in_order"),
        )
    )
