"""Validation of raw feed rows. It is stricter than cleaning, which drops only unusable rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
)

from tillbook.functions.nonfinite import is_finite
from tillbook.operators.cleaning import RAW_COLUMNS, as_feed, with_parsed_columns
from tillbook.terms import INFLOW_TYPES, OUTFLOW_TYPES

# In order of precedence: a row's quarantine reason is the first check it fails.
FAULTS = ("bad_time", "no_user", "bad_amount", "bad_type", "wrong_sign")


def _fault_checks() -> dict[str, Column]:
    """Map each failure reason to a never-null predicate on ``with_parsed_columns`` output."""
    amount = col("amount_read")
    has_finite_amount = is_finite(amount).eqNullSafe(True)
    is_inflow = col("transaction_type").isin(*INFLOW_TYPES).eqNullSafe(True)
    is_outflow = col("transaction_type").isin(*OUTFLOW_TYPES).eqNullSafe(True)
    return {
        "bad_time": isnull("time_read"),
        "no_user": isnull("user_id"),
        "bad_amount": ~has_finite_amount,
        "bad_type": ~(is_inflow | is_outflow),
        "wrong_sign": has_finite_amount
        & ((is_inflow & (amount < 0)) | (is_outflow & (amount > 0))),
    }


def split_by_validity(raw_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows as a typed feed, and invalid rows in raw form with a failure ``reason``."""
    checks = _fault_checks()
    reason = coalesce(*(when(checks[check_name], check_name) for check_name in FAULTS))
    checked_df = with_parsed_columns(raw_feed).withColumn("reason", reason)
    valid_df = as_feed(checked_df.where(isnull("reason")))
    invalid_df = checked_df.where(isnotnull("reason")).select(*RAW_COLUMNS, "reason")
    return valid_df, invalid_df


def fault_counts(raw_feed: DataFrame) -> DataFrame:
    """Count raw rows and validation failures per date and source system.

    A row is counted under every check it fails.
    """
    checks = _fault_checks()
    return (
        with_parsed_columns(raw_feed)
        .groupBy("event_date", "source_system")
        .agg(
            count("*").alias("raw_rows"),
            *(count_if(checks[check_name]).alias(check_name) for check_name in FAULTS),
            count_if(reduce(or_, checks.values())).alias("invalid_rows"),
        )
        .withColumn("invalid_share", col("invalid_rows") / col("raw_rows"))
    )
