"""Match transfers between wallets by event time and absolute amount (the feed has no transfer ID).

Legs are grouped rather than self-joined, so thousands of identical standing orders with the same
timestamp produce one ambiguous transfer instead of millions of pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tillbook.functions.nonfinite import is_finite
from tillbook.operators.components import connected_components
from tillbook.operators.skew import group_sizes, salted_join
from tillbook.terms import TRANSFER_IN, TRANSFER_OUT

_TRANSFER_KEY = ("event_time", "amount")


def match_transfers(feed: DataFrame) -> DataFrame:
    """Return one row per transfer with its sender, receiver and match status."""
    transfers = (
        _extract_transfer_legs(feed)
        .distinct()
        .groupBy(*_TRANSFER_KEY)
        .agg(
            count("sender").alias("senders"),
            count("receiver").alias("receivers"),
            _single_user_or_null("sender").alias("sender_id"),
            _single_user_or_null("receiver").alias("receiver_id"),
        )
    )
    status = (
        when(least("senders", "receivers") == 0, "one_sided")
        .when(greatest("senders", "receivers") == 1, "matched")
        .otherwise("ambiguous")
    )
    return transfers.withColumn("status", status)


def wallet_groups(feed: DataFrame) -> DataFrame:
    """Group users into connected components of matched transfers, labeled by minimum user ID."""
    edges = (
        _extract_transfer_legs(feed)
        .groupBy(*_TRANSFER_KEY)
        .agg(
            _single_user_or_null("sender").alias("sender"),
            _single_user_or_null("receiver").alias("receiver"),
        )
    )
    members = connected_components(edges, "sender", "receiver").toDF(
        "user_id", "group_id"
    )
    sizes = group_sizes(members, "group_id")
    return salted_join(members, sizes, ["group_id"], sizes).select(
        "user_id", "group_id", col("rows").alias("group_size")
    )


def _extract_transfer_legs(feed: DataFrame) -> DataFrame:
    """Extract transfer legs, each with its user as either ``sender`` or ``receiver``."""
    transaction_type = col("transaction_type")
    amount = col("amount")
    is_outgoing = (transaction_type == TRANSFER_OUT) & (amount < 0)
    is_incoming = (transaction_type == TRANSFER_IN) & (amount > 0)
    # Filter on the type separately to allow predicate pushdown to the scan.
    transfers = feed.where(transaction_type.isin(TRANSFER_IN, TRANSFER_OUT))
    return transfers.where((is_outgoing | is_incoming) & is_finite(amount)).select(
        "event_time",
        F.abs(amount).alias("amount"),
        when(is_outgoing, col("user_id")).alias("sender"),
        when(is_incoming, col("user_id")).alias("receiver"),
    )


def _single_user_or_null(user_col: str) -> Column:
    """Aggregate ``user_col`` to its value if it has exactly one distinct user, otherwise null."""
    return when(F.min(user_col) == F.max(user_col), F.min(user_col))
