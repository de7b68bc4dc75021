"""Detect valid transactions that are anomalous relative to their wallet's history.

Each row is scored only against the wallet's prior days. The result is therefore available at the
end of its day, before interest is paid, and an outlier cannot contaminate its own baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expm1,
    isnotnull,
    log1p,
    pmod,
    sqrt,
    try_divide,
    when,
)

from tillbook.functions import utc
from tillbook.operators.history import (
    HISTORY_KEY,
    is_outflow,
    aggregate_by_user_day,
    user_days_before_current,
)
from tillbook.operators.skew import group_sizes, salted_join

# Number of equal-width buckets in the UTC time-of-day histogram.
_DAY_PARTS = 6
# Pseudo-count for a unit-variance prior on each wallet's log amounts. Without it, a run of
# identical amounts would make any other amount look like an outlier.
_PRIOR_ROWS = 4
_DIRECTIONS = ("in", "out")


def detect_unusual_transactions(
    feed: DataFrame,
    min_history: int = 10,
    max_z_score: float = 3.5,
    rarest_share: float = 0.005,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return validated feed rows with an unusually large amount or unusual time for their wallet.

    ``amount_score`` is the z-score of the log absolute amount against the wallet's prior rows in
    the same direction, and requires ``min_history`` such rows. ``time_share`` is the smoothed
    fraction of its prior rows in the same time-of-day bucket. ``reason`` is ``amount``, ``time`` or
    ``amount_and_time``. See ``split_hot_keys`` for ``sized_by``.
    """
    features_df = feed.withColumns(
        {
            "date": col("event_date"),
            "size": log1p(F.abs("amount")),
            "direction": when(is_outflow(), "out").otherwise("in"),
            "part": pmod(
                utc.period_number("event_time", utc.DAY // _DAY_PARTS), _DAY_PARTS
            ),
        }
    )
    count, total, sum_squares = map(_stat_for_direction, ("rows", "sizes", "squares"))
    mean = when(count >= min_history, try_divide(total, count))
    variance = (sum_squares - total * mean + _PRIOR_ROWS) / (count - 1 + _PRIOR_ROWS)
    bucket_count = array(*(f"part_{part}" for part in range(_DAY_PARTS)))[col("part")]
    history_count = col("rows_in") + col("rows_out")
    amount_reason = when(col("amount_score") > max_z_score, "amount")
    time_reason = when(col("time_share") < rarest_share, "time")
    user_row_counts = group_sizes(feed if sized_by is None else sized_by, "user_id")
    return (
        salted_join(
            features_df,
            _compute_user_baselines(features_df),
            HISTORY_KEY,
            user_row_counts,
        )
        .select(
            "user_id",
            "event_time",
            "cdc_sequence_num",
            "transaction_type",
            "amount",
            expm1(mean).alias("typical_amount"),
            ((col("size") - mean) / sqrt(variance)).alias("amount_score"),
            ((bucket_count + 0.5) / (history_count + 0.5 * _DAY_PARTS)).alias(
                "time_share"
            ),
        )
        .withColumn("reason", concat_ws("_and_", amount_reason, time_reason))
        .where(col("reason") != "")
    )


def _compute_user_baselines(features_df: DataFrame) -> DataFrame:
    """Compute moments and time-of-day counts over all prior days, per user and active day.

    Each user's first active day has no baseline and is omitted.
    """
    agg_exprs = {
        f"part_{part}": count_if(col("part") == part) for part in range(_DAY_PARTS)
    }
    for direction in _DIRECTIONS:
        matches_direction = col("direction") == direction
        log_amount = when(matches_direction, col("size")).otherwise(0.0)
        agg_exprs[f"rows_{direction}"] = count_if(matches_direction)
        agg_exprs[f"sizes_{direction}"] = F.sum(log_amount)
        agg_exprs[f"squares_{direction}"] = F.sum(log_amount * log_amount)
    prior_days = user_days_before_current()
    return (
        aggregate_by_user_day(
            features_df, *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        .select(
            *HISTORY_KEY,
            *(F.sum(name).over(prior_days).alias(name) for name in agg_exprs),
        )
        .where(isnotnull("rows_in"))
    )


def _stat_for_direction(tally: str) -> Column:
    return when(col("direction") == "in", col(f"{tally}_in")).otherwise(
        col(f"{tally}_out")
    )
