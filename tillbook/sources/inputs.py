"""The standard input layout: one ``<name>.parquet`` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.feed import read_feed, read_raw_feed
from tillbook.sources.rates import read_rates

FEED = "wallet_cdc"
NEXT_DELIVERY = "wallet_cdc_next"
KIOSK_FEED = "kiosk_cdc"
ARRIVALS = "feed_arrivals"
RATES = "daily_rates"
RATE_CORRECTIONS = "rate_corrections"
STORED_HISTORY = "stored_history"
HISTORY_CHANGES = "history_changes"
CHANGE_MESSAGES = "change_messages"


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in one directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without cleaning or validation."""
        return self.spark.read.parquet(self.path(name))

    def raw_feed(self, name: str = FEED) -> DataFrame:
        """Read a raw feed and validate that it has the required columns."""
        return read_raw_feed(self.spark, self.path(name))

    def feed(self, *names: str) -> DataFrame:
        """Read, clean and union the named feeds. Defaults to the main feed."""
        return read_feed(self.spark, *map(self.path, names or (FEED,)))

    def rates(self, name: str = RATES) -> DataFrame:
        """Read the valid rows of a rates table."""
        return read_rates(self.spark, self.path(name))
