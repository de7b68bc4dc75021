"""Approximate aggregations that shuffle Spark's mergeable sketches instead of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    trunc,
    when,
)

from tillbook.functions.money import Money, with_window_total
from tillbook.functions.nonfinite import from_stand_in, is_finite, to_stand_in
from tillbook.operators.calendar import fill_dates, fill_months
from tillbook.operators.skew import SALT, with_lane
from tillbook.sources.scratch import materialize

# 2^15 registers give a standard error of about 0.6%.
_HLL_BITS = 15
# This sketch size keeps the rank error below 0.06% with 99% confidence.
_QUANTILE_SIZE = 5_000
# This many counters keep the count error below 0.1% of the total row count.
_HEAVY_HITTER_COUNTERS = 4_096
_MERGE_BUCKETS = 1_024


def active_users(feed: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct users for every date in the feed's date range."""
    daily = _build_sketches(
        feed.withColumnRenamed("event_date", "date"),
        "date",
        build=hll_sketch_agg("user_id", _HLL_BITS),
        merge=hll_union_agg("sketch"),
    )
    filled_days = fill_dates(daily).withColumn(
        "users", when(~col("carried"), col("sketch"))
    )
    sketch_30d = hll_union_agg("users", True).over(
        Window.orderBy("date").rowsBetween(-29, 0)
    )
    return filled_days.select(
        "date",
        coalesce(hll_sketch_estimate("users"), lit(0)).alias("users_1d"),
        coalesce(hll_sketch_estimate(sketch_30d), lit(0)).alias("users_30d"),
    )


def amount_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of absolute amounts per transaction type, ignoring non-finite values."""
    finite_df = feed.where(is_finite("amount"))
    quantiles = _estimate_quantiles(
        finite_df, "transaction_type", F.abs("amount"), percentiles
    )
    return quantiles.toDF("transaction_type", "percentile", "row_count", "amount")


def month_end_balance_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate month-end balance percentiles across all wallets for each month with feed rows."""
    changes = materialize(
        feed.groupBy("user_id", trunc("event_date", "month").alias("month")).agg(
            Money.of("amount").sum().alias("change")
        ),
        "monthly-changes",
    )
    running_window = Window.partitionBy("user_id").orderBy("month")
    active = with_window_total(changes, "balance", Money.col("change"), running_window)
    # One row per calendar month, so it is safe to broadcast.
    months = broadcast(changes.select("month").distinct())
    balances = fill_months(
        active, "user_id", through=changes.agg(F.max("month")).scalar()
    ).join(months, "month", "left_semi")
    quantiles = _estimate_quantiles(
        balances, "month", to_stand_in(col("balance")), percentiles
    )
    return quantiles.select(
        "month",
        "percentile",
        col("size").alias("wallets"),
        from_stand_in(col("value")).alias("balance"),
    )


def heavy_users(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each date's heavy hitters: users with at least ``min_share`` of its rows.

    Counts are approximate, but users with less than half of that share are never returned.
    ``min_share`` must be at least 0.4%, four times the count error.
    """
    if min_share < 0.004:
        raise ValueError(f"a share of {min_share} is within the error of the counts")
    threshold = 0.75 * min_share
    daily = _build_sketches(
        feed.withColumnRenamed("event_date", "date"),
        "date",
        build=expr(f"approx_top_k_accumulate(user_id, {_HEAVY_HITTER_COUNTERS})"),
        merge=expr(f"approx_top_k_combine(sketch, {_HEAVY_HITTER_COUNTERS})"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return daily.select(
        "date",
        inline(top_k).alias("user_id", "estimated_rows"),
        col("size").alias("day_rows"),
    ).where(col("estimated_rows") >= col("day_rows") * threshold)


def _estimate_quantiles(
    df: DataFrame, group_col: str, value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the ``value`` at each ``percentile`` per group, with its row count as ``size``."""
    build = kll_sketch_agg_double(value, _QUANTILE_SIZE)
    merge = kll_merge_agg_double("sketch", _QUANTILE_SIZE)
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percentiles])
    )
    return (
        _build_sketches(df, group_col, build, merge)
        .withColumns({"percentile": lit(list(percentiles)), "value": quantiles})
        .select(group_col, "size", inline(arrays_zip("percentile", "value")))
        .select(group_col, "percentile", "size", "value")
    )


def _build_sketches(
    df: DataFrame, group_col: str, build: Column, merge: Column
) -> DataFrame:
    """Compute each group's ``sketch`` and row count (``size``).

    A large input can produce a million partial sketches per group, too many for one task to merge,
    so they are first merged within salt buckets.
    """
    return (
        with_lane(df, _MERGE_BUCKETS)
        .groupBy(group_col, SALT)
        .agg(build.alias("sketch"), count("*").alias("size"))
        .groupBy(group_col)
        .agg(merge.alias("sketch"), F.sum("size").alias("size"))
    )
