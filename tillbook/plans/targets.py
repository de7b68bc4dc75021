"""Helpers for creating output targets for named queries and reading them back."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.jobs.ledger import HISTORY, TRANSACTIONS, Ledger
from tillbook.sources.database import Database
from tillbook.sources.scratch import new_path
from tillbook.sources.tables import Table


def new_table(spark: SparkSession, label: str, partition_col: str = "date") -> Table:
    """Return a table at a new scratch path."""
    return Table(spark, new_path(spark, label), partition_col)


def new_ledger(spark: SparkSession) -> Ledger:
    """Return a ledger at a new scratch path."""
    return Ledger(spark, new_path(spark, "ledger"))


def target_database(spark: SparkSession) -> Database:
    """Return the database configured in the environment, falling back to a new embedded one."""
    return Database.from_environment() or Database.embedded(spark)


def union_ledger_tables(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Read both ledger tables by name and union them, with their monetary column as ``value``."""
    history, transactions = (
        read_table(name).select(
            lit(name).alias("table_name"), "user_id", "date", value_col
        )
        for name, value_col in ((HISTORY, "balance"), (TRANSACTIONS, "interest_amount"))
    )
    return history.union(transactions).withColumnRenamed("balance", "value")
