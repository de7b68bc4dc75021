"""Queries for cleaning, profiling and validating the change feed."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.quarantine import quarantine_feed
from tillbook.operators import changes, feed_health, profiling, validation
from tillbook.operators.cleaning import RAW_COLUMNS
from tillbook.plans.targets import new_table
from tillbook.sources.inputs import FEED, KIOSK_FEED, Inputs


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, parsing time and amount and dropping rows without a time, user or amount."""
    return Inputs(spark, data_dir).feed()


def ingest_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sources with different column types and column orders into one cleaned feed."""
    return Inputs(spark, data_dir).feed(FEED, KIOSK_FEED)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, stored type and missing values for each column of the raw feeds."""
    inputs = Inputs(spark, data_dir)
    main_profile = profiling.column_profile(inputs.table(FEED), FEED)
    return main_profile.unionByName(
        profiling.column_profile(inputs.table(KIOSK_FEED), KIOSK_FEED)
    )


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by transaction type, by change operation and by source system."""
    return profiling.value_counts(Inputs(spark, data_dir).raw_feed())


def profile_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per event date, sorted by date."""
    return profiling.daily_counts(Inputs(spark, data_dir).raw_feed())


def profile_preview(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Preview a few raw rows, exactly as stored."""
    return Inputs(spark, data_dir).raw_feed().select(*RAW_COLUMNS).limit(rows)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid rows to separate tables and return the invalid rows with reasons."""
    valid_table = new_table(spark, "valid", "event_date")
    quarantine_table = new_table(spark, "faulty", "reason")
    quarantine_feed(Inputs(spark, data_dir).raw_feed(), valid_table, quarantine_table)
    return quarantine_table.read()


def feed_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows per day and source system, by failure reason."""
    return validation.fault_counts(Inputs(spark, data_dir).raw_feed())


def feed_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a source's volume is under half or over twice its previous week's mean."""
    return feed_health.volume_alerts(Inputs(spark, data_dir).feed())


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing sequence numbers."""
    return feed_health.sequence_gaps(Inputs(spark, data_dir).raw_feed())


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delay in days, to decide how long to accept late-arriving data."""
    return feed_health.lateness(Inputs(spark, data_dir).feed())


def feed_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned feed by sequence number."""
    return changes.one_row_per_sequence_number(Inputs(spark, data_dir).feed())


def feed_apply_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current entries after applying the feed's updates and deletes."""
    return changes.standing_entries(Inputs(spark, data_dir).feed())


def balance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with balance drift from treating duplicates, updates and deletes as inserts."""
    return changes.drifting_balances(Inputs(spark, data_dir).feed())
