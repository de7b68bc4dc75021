"""Queries based on approximate sketches and machine learning models."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import anomalies, cost_forecast, outflow_risk, segments
from tillbook.operators import sketches
from tillbook.operators.history import flagged_days
from tillbook.operators.interest import payouts
from tillbook.operators.validation import split_by_validity
from tillbook.sources.inputs import Inputs

_PREDICTED_WEEK = datetime.date(2025, 5, 25)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and over a trailing 30-day window."""
    return sketches.active_users(Inputs(spark, data_dir).feed())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction size quantiles for each transaction type."""
    return sketches.amount_quantiles(Inputs(spark, data_dir).feed())


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate month-end balance quantiles across all wallets."""
    return sketches.month_end_balance_quantiles(Inputs(spark, data_dir).feed())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who account for at least 1% of a day's rows."""
    return sketches.heavy_users(Inputs(spark, data_dir).feed())


def outflow_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: datetime.date = _PREDICTED_WEEK,
    training_weeks: int = 3,
) -> DataFrame:
    """Predict one week's outflow probability per wallet from the preceding ``training_weeks``."""
    feed = Inputs(spark, data_dir).feed()
    predictions = outflow_risk.predict_outflows(feed, week_start, training_weeks)
    outflow_risk.report_quality(predictions)
    return predictions


def interest_cost_forecast(
    spark: SparkSession, data_dir: str, *, week_start: datetime.date = _PREDICTED_WEEK
) -> DataFrame:
    """Forecast one week's daily interest cost at the default rate from the preceding weeks."""
    payouts_df = payouts(flagged_days(Inputs(spark, data_dir).feed()))
    forecast = cost_forecast.forecast_cost(payouts_df, week_start)
    cost_forecast.report_error(forecast)
    return forecast


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets into four segments by usage."""
    return segments.segment_wallets(Inputs(spark, data_dir).feed())


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect valid transactions whose amount or timing is anomalous for their wallet."""
    raw_feed = Inputs(spark, data_dir).raw_feed()
    valid_df, _ = split_by_validity(raw_feed)
    return anomalies.detect_unusual_transactions(valid_df, sized_by=raw_feed)
