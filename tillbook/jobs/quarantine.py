"""Validate inputs and route invalid rows to quarantine or dead-letter tables for review."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillbook.jobs.steps import step
from tillbook.operators.messages import DECODED_COLUMNS, dead_letters, decode_messages
from tillbook.operators.skew import with_lane
from tillbook.operators.validation import FAULTS, split_by_validity
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table

log = logging.getLogger(__name__)


def quarantine_feed(
    raw_df: DataFrame, valid_table: Table, quarantine_table: Table
) -> dict[str, int]:
    """Write valid rows with parsed types, and quarantine invalid rows unchanged with a ``reason``.

    Returns the row count per reason, plus the valid row count under ``"valid"``.
    """
    valid_df, invalid_df = map(with_lane, split_by_validity(raw_df))
    with step("write valid rows"):
        counts = {"valid": valid_table.overwrite(valid_df)["row_count"]}
    with step("write quarantine"):
        count_exprs = {reason: count_if(col("reason") == reason) for reason in FAULTS}
        metrics = quarantine_table.overwrite(invalid_df, **count_exprs)
    counts.update((reason, metrics[reason]) for reason in FAULTS)
    log.info("validated the feed: %s", counts)
    return counts


def decode_with_dead_letters(
    messages_df: DataFrame, dead_letter_table: Table
) -> DataFrame:
    """Decode change messages, writing invalid ones with their payload to the dead-letter table."""
    with step("decode messages"):
        decoded_df = materialize(
            decode_messages(messages_df).distinct(), "decoded-messages"
        )
    with step("write dead letters"):
        metrics = dead_letter_table.overwrite(dead_letters(decoded_df))
    log.info("set aside %d invalid messages", metrics["row_count"])
    return decoded_df.select(*DECODED_COLUMNS)
