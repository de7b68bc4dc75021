"""Persistent ledger state for ingesting deliveries incrementally, without rereading earlier ones."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillbook.operators.history import (
    HISTORY_COLUMNS,
    HISTORY_KEY,
    changed_days,
    daily_changes,
    initial_changed_days,
    has_movement,
)
from tillbook.operators.interest import with_payout
from tillbook.operators.skew import with_lane
from tillbook.operators.transactions import TRANSACTION_COLUMNS, feed_entries
from tillbook.sources.keyed import DELETED, KeyedTable
from tillbook.sources.scratch import cached
from tillbook.sources.tables import Table
from tillbook.terms import InterestTerms

log = logging.getLogger(__name__)


class IncrementalHistory(KeyedTable):
    """A date-partitioned wallet history in which each delivery writes only the rows it changes.

    Each balance is stored with the exact daily sum and movement flags, so the history always matches
    a full rebuild, even if a very large amount is reversed in a later delivery.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY_KEY, HISTORY_COLUMNS, partition="date")

    def prepare(self, feed: DataFrame) -> None:
        """Initialize the schema from a clean ``feed`` so the table is readable while empty."""
        self.declare(initial_changed_days(feed).schema)

    def merge(self, delivery_df: DataFrame, delivery_id: str) -> DataFrame:
        """Merge a clean delivery once per id and return the changed days, including on a retry."""
        self.prepare(delivery_df)
        if (changed_df := self.changes(delivery_id)) is not None:
            log.info("delivery %s is already merged", delivery_id)
            return changed_df
        if self.is_new():
            return self.apply(initial_changed_days(delivery_df), delivery_id)
        with cached(daily_changes(delivery_df, has_movement())) as deltas_df:
            return self.apply(
                changed_days(self.current(users_of=deltas_df), deltas_df), delivery_id
            )


class IncrementalPayoutTable(KeyedTable):
    """Payouts for an :class:`IncrementalHistory`. ``replaces`` holds each row's previous amount."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY_KEY, TRANSACTION_COLUMNS)

    def prepare(self, feed: DataFrame) -> None:
        """Initialize the schema from a clean ``feed`` so the table is readable while empty."""
        self.declare(
            feed_entries(feed).withColumn("replaces", col("interest_amount")).schema
        )

    def follow(
        self,
        days_df: DataFrame,
        rates_df: DataFrame,
        terms: InterestTerms,
        change_id: str,
    ) -> DataFrame:
        """Upsert or delete payouts for the changed days, once per id, and return the changes."""
        if (changed_df := self.changes(change_id)) is not None:
            return changed_df
        existing_df = self.current(users_of=days_df).selectExpr(
            *HISTORY_KEY, "interest_amount AS replaces"
        )
        recomputed_df = with_payout(days_df, rates_df, terms).select(
            *TRANSACTION_COLUMNS
        )
        changed_df = recomputed_df.join(existing_df, HISTORY_KEY, "left").where(
            "NOT interest_amount <=> replaces"
        )
        return self.apply(
            changed_df.withColumn(DELETED, isnull("interest_amount")), change_id
        )


class LedgerState:
    """Daily aggregates and individual entries for all ingested deliveries, partitioned by date.

    Each date partition of the two ledger tables can be derived from the same date in this state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.days = IncrementalHistory(spark, f"{path}/wallet_days")
        self.entries = Table(spark, f"{path}/entries")

    def receive(self, delivery_df: DataFrame, delivery_id: str) -> DataFrame:
        """Ingest a clean delivery once per id and return the changed days."""
        if self.days.changes(delivery_id) is None:
            self.entries.append_once(with_lane(feed_entries(delivery_df)), delivery_id)
        return self.days.merge(delivery_df, delivery_id)

    def on(self, dates: Collection) -> tuple[DataFrame, DataFrame]:
        """Return the flagged daily balances and entries (with feed column names) for ``dates``."""
        feed = self.entries.read(dates).toDF("user_id", "event_date", "amount")
        return self.days.current().where(self.entries.among(dates)), feed
