"""Forecast daily interest cost with a linear trend and multiplicative weekday seasonality."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from tillbook.functions.money import Money
from tillbook.functions.nonfinite import is_finite
from tillbook.sources.scratch import materialize

log = logging.getLogger(__name__)


def forecast_cost(
    payouts: DataFrame, start: datetime.date, days: int = 7, half_life_days: float = 28
) -> DataFrame:
    """Return ``forecast_cost`` for each of ``days`` dates from ``start``, fitted on earlier dates.

    ``actual_cost`` is the date's total in ``payouts``, or 0 if it has none. Non-finite payouts are
    excluded from the fit, which uses one row per date since the first payout. Weights decay
    exponentially with ``half_life_days``, so a single mistyped year cannot distort the trend.
    """
    cost = Money.of("interest_amount")
    daily_costs = (
        payouts.withColumn("finite", is_finite("interest_amount"))
        .groupBy("date")
        .agg(
            cost.sum().double().alias("cost"),
            cost.where("finite").sum().double().alias("finite_cost"),
        )
    )
    day = col("day")
    first_day = least(datediff(F.min("date"), lit(start)), lit(0))
    calendar = (
        daily_costs.agg(sequence(first_day, lit(days - 1)).alias("days"))
        .select(explode("days").alias("day"))
        .withColumn("date", date_add(lit(start), day))
        .withColumn("weight", when(day < 0, F.pow(2, day / half_life_days)))
    )
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(weekday("date"))

    def weighted_mean(value: Column, window: WindowSpec = global_window) -> Column:
        return try_divide(
            F.sum(value * col("weight")).over(window), F.sum("weight").over(window)
        )

    observed = coalesce("finite_cost", lit(0.0))
    day_variance = weighted_mean(day**2) - weighted_mean(day) ** 2
    slope = when(
        day_variance > 1e-9,
        (weighted_mean(day * observed) - weighted_mean(day) * weighted_mean(observed))
        / day_variance,
    ).otherwise(0)
    trend = greatest(
        weighted_mean(observed) + slope * (day - weighted_mean(day)), lit(0.0)
    )
    weekday_factor = try_divide(
        weighted_mean(observed, weekday_window),
        weighted_mean(col("trend"), weekday_window),
    )
    forecast = (
        calendar.join(daily_costs, "date", "left")
        .withColumn("trend", trend)
        .withColumn("forecast", col("trend") * coalesce(weekday_factor, lit(1.0)))
        .where(col("day") >= 0)
        .select(
            "date",
            greatest("forecast", lit(0.0)).alias("forecast_cost"),
            coalesce("cost", lit(0.0)).alias("actual_cost"),
        )
    )
    return materialize(forecast, "cost-forecast")


def report_error(forecast: DataFrame) -> float | None:
    """Log and return total absolute error over total actual cost (WAPE); None if the cost is 0."""
    total_abs_error = F.sum(F.abs(col("forecast_cost") - col("actual_cost")))
    relative_error = forecast.agg(
        try_divide(total_abs_error, F.sum("actual_cost"))
    ).first()[0]
    log.info("relative error of the interest forecast: %s", relative_error)
    return relative_error
