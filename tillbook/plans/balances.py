"""Queries for balances, statements and cash flows."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.operators import history, intraday, statements, transfers
from tillbook.operators.ordering import with_position
from tillbook.operators.overdraft_guard import replay_with_guard
from tillbook.sources.inputs import Inputs


def daily_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's transactions per day."""
    return history.net_change_per_day(Inputs(spark, data_dir).feed())


def movement_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each user made a withdrawal or outgoing transfer."""
    return history.movement_days(Inputs(spark, data_dir).feed())


def stable_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balances over 100 that stay unchanged for the following 24 hours."""
    return history.stable_balances(
        history.wallet_history(Inputs(spark, data_dir).feed())
    )


def history_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full wallet history with a global row number, ordered by date and then user."""
    history_df = history.wallet_history(Inputs(spark, data_dir).feed())
    return with_position(history_df, "date", "user_id").orderBy("position")


def history_every_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a balance for every wallet and calendar day, forward-filling inactive days."""
    return history.forward_fill_balances(Inputs(spark, data_dir).feed())


def running_balance_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wallet's running balance after each transaction."""
    inputs = Inputs(spark, data_dir)
    return intraday.balance_after_each_row(inputs.feed(), sized_by=inputs.raw_feed())


def account_balances_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: datetime.datetime = datetime.datetime(2025, 5, 1, 10, tzinfo=datetime.UTC),
) -> DataFrame:
    """Return each account's balance and its owner's wallet balance as of ``instant``."""
    return intraday.account_balances(Inputs(spark, data_dir).feed(), lit(instant))


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's monthly opening and closing balances, inflows, outflows and interest."""
    inputs = Inputs(spark, data_dir)
    return statements.monthly_statements(inputs.feed(), inputs.rates())


def daily_funds_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total end-of-day balance across all wallets, including inactive ones."""
    return statements.funds_held(Inputs(spark, data_dir).feed())


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a wallet's closing balance was negative."""
    return statements.overdraft_spells(Inputs(spark, data_dir).feed())


def overdraft_guard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each wallet's balance, declining debits with insufficient funds."""
    inputs = Inputs(spark, data_dir)
    return replay_with_guard(inputs.feed(), sized_by=inputs.raw_feed())


def dormant_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets that hold over 100 but earn no interest, having been inactive for 30+ days."""
    return statements.dormant_wallets(Inputs(spark, data_dir).feed())


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum inflows and outflows by month, source system and transaction type, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return statements.flow_totals(inputs.feed(), sized_by=inputs.raw_feed())


def deposit_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each wallet's remaining deposits under FIFO spending."""
    return statements.deposit_ages(Inputs(spark, data_dir).feed())


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers between wallets, including unmatched and ambiguous legs."""
    return transfers.match_transfers(Inputs(spark, data_dir).feed())


def transfer_wallet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets that are connected by transfers, directly or transitively."""
    return transfers.wallet_groups(Inputs(spark, data_dir).feed())
