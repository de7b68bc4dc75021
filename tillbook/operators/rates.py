"""Cleaning, lookup and auditing of published daily interest rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook.functions.parsing import read_date, read_number
from tillbook.operators.calendar import fill_dates
from tillbook.terms import STANDARD_TERMS, InterestTerms

RATE_COLUMNS = ("date", "rate")


def empty_rates(spark: SparkSession) -> DataFrame:
    """Return an empty rates table. Catalyst optimizes away joins against it."""
    return spark.sql(
        "SELECT CAST(NULL AS DATE) AS date, CAST(NULL AS DOUBLE) AS rate WHERE false"
    )


def clean_rates(raw_rates: DataFrame) -> DataFrame:
    """Parse ``date`` and ``rate``, dropping rows where either is invalid. Duplicates are kept."""
    return raw_rates.select(
        read_date(raw_rates, "date").alias("date"),
        read_number(raw_rates, "rate").alias("rate"),
    ).where(isnotnull("date") & isnotnull("rate"))


def with_published_rate(df: DataFrame, rates: DataFrame, output_col: str) -> DataFrame:
    """Add the highest rate published for each row's date as ``output_col``, or null if none."""
    # One row per calendar date however large the rates table is, so it is safe to broadcast.
    max_rates = rates.groupBy("date").agg(F.max("rate").alias(output_col))
    return df.join(broadcast(max_rates), "date", "left")


def with_daily_rate(
    df: DataFrame, rates: DataFrame | None, terms: InterestTerms = STANDARD_TERMS
) -> DataFrame:
    """Add the ``daily_rate`` for each row's date and a ``used_default`` fallback flag."""
    default_rate = lit(float(terms.default_rate))
    if rates is None:
        return df.withColumns({"daily_rate": default_rate, "used_default": lit(True)})
    rate_exprs = {
        "daily_rate": coalesce("published_rate", default_rate),
        "used_default": isnull("published_rate"),
    }
    with_rates = with_published_rate(df, rates, "published_rate")
    return with_rates.withColumns(rate_exprs).drop("published_rate")


def audit_rates(
    feed: DataFrame, rates: DataFrame, terms: InterestTerms = STANDARD_TERMS
) -> DataFrame:
    """Report the rate status and active user count for every date in the feed's date range."""
    activity = feed.groupBy(col("event_date").alias("date")).agg(
        count_distinct("user_id").alias("users")
    )
    rate_stats = rates.groupBy("date").agg(
        count("*").alias("usable_rows"),
        count_distinct("rate").alias("distinct_rates"),
        F.max("rate").alias("highest"),
    )
    status = (
        when(col("usable_rows") == 0, "missing")
        .when(col("usable_rows") == 1, "single")
        .when(col("distinct_rates") == 1, "repeated")
        .otherwise("conflicting")
    )
    return (
        fill_dates(activity)
        .join(rate_stats, "date", "left")
        .fillna(0, ["usable_rows", "distinct_rates"])
        .select(
            "date",
            "usable_rows",
            "distinct_rates",
            status.alias("status"),
            coalesce("highest", lit(terms.default_rate)).alias("applied_rate"),
            when(col("carried"), 0).otherwise(col("users")).alias("active_users"),
        )
    )
