"""Build the transactions table from feed amounts and interest payouts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.operators.skew import with_lane

# ``interest_amount`` holds deposits and withdrawals as well as payouts.
TRANSACTION_COLUMNS = ["user_id", "date", "interest_amount"]
PAYOUT_ENTRY_TYPE = "INTEREST"
HIGH_VALUE_THRESHOLD = 100.0


def feed_entries(feed: DataFrame) -> DataFrame:
    """Project feed rows onto the transactions table schema."""
    date = col("event_date").cast("date").alias("date")
    return feed.select("user_id", date, col("amount").alias("interest_amount"))


def all_transactions(feed: DataFrame, payouts: DataFrame) -> DataFrame:
    """Union feed rows and payouts. The table has no primary key, so duplicates are kept."""
    return feed_entries(feed).unionByName(payouts.select(*TRANSACTION_COLUMNS))


def transactions_to_store(feed: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return :func:`all_transactions` with a salt column for writing to a ``Table``.

    Only feed rows can have duplicates, so payouts are not salted.
    """
    entries = with_lane(feed_entries(feed))
    return entries.unionByName(
        payouts.select(*TRANSACTION_COLUMNS), allowMissingColumns=True
    )


def detailed_transactions(feed: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return transactions with event time, account, entry type and a flag identifying payouts."""
    entries = feed.select(
        "user_id",
        col("event_date").alias("date"),
        "event_time",
        "account_id",
        "amount",
        col("transaction_type").alias("entry_type"),
        lit(False).alias("is_payout"),
    )
    payout_entries = payouts.select(
        "user_id",
        "date",
        col("interest_amount").alias("amount"),
        lit(PAYOUT_ENTRY_TYPE).alias("entry_type"),
        lit(True).alias("is_payout"),
    )
    return entries.unionByName(payout_entries, allowMissingColumns=True)


def filter_high_value(
    transactions: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Keep transactions whose signed amount exceeds ``threshold``, so large debits are excluded."""
    return transactions.where(col("interest_amount") > threshold)
