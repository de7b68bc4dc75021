"""Tests for approximate queries: check sketches against exact counts and models on holdout data."""

import datetime
import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import (
    assert_same_rows,
    make_feed_row,
    create_clean_feed,
    may,
    query_files,
    collect_sorted_rows,
)
from tillbook.models import anomalies, cost_forecast, outflow_risk, segments
from tillbook.operators import sketches
from tillbook.operators.validation import split_by_validity
from tillbook.plans import estimates
from tillbook.plans.catalog import named_queries, sql_definitions
from tillbook.plans.interest import payout_audit_sample
from tillbook.sources.inputs import Inputs
from tillbook.terms import OUTFLOW_TYPES

QUERIES = named_queries()
SQL_DEFINITIONS = sql_definitions()


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.01" if request.param == "realistic" else awkward_dir)


def run_reference_query(data_dir, query_name: str) -> pd.DataFrame:
    return query_files(data_dir, SQL_DEFINITIONS[query_name]).to_pandas()


def assert_percentiles(estimates_df, values_by_group: dict, num_percentiles: int):
    """Assert that each estimate is a value from its group with a rank error of at most 0.2%."""

    def sort_key(value: float) -> tuple:
        return (1, 0) if math.isnan(value) else (0, value)

    sorted_by_group = {
        group: sorted(map(sort_key, values))
        for group, values in values_by_group.items()
    }
    rows = collect_sorted_rows(estimates_df)
    assert Counter(row[0] for row in rows) == dict.fromkeys(
        values_by_group, num_percentiles
    )
    for group, percentile, group_size, value in rows:
        values = sorted_by_group[group]
        lower_rank = bisect_left(values, sort_key(value))
        upper_rank = bisect_right(values, sort_key(value))
        assert group_size == len(values) and lower_rank < upper_rank
        assert lower_rank - 1 <= (percentile / 100 + 0.002) * group_size
        assert upper_rank + 1 >= (percentile / 100 - 0.002) * group_size


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_approx_active_users_within_error_bounds(spark, folder):
    feed_pdf = run_reference_query(folder, "ingest_feed")
    users_by_date = feed_pdf.groupby("event_date").user_id.agg(set).to_dict()
    rows = collect_sorted_rows(estimates.approx_active_users(spark, folder))
    assert [row[0] for row in rows] == list(
        pd.date_range(min(users_by_date), max(users_by_date)).date
    )
    for date, *approx_counts in rows:
        for window_days, approx_count in zip((1, 30), approx_counts, strict=True):
            daily_user_sets = (
                users_by_date.get(date - datetime.timedelta(days_ago), ())
                for days_ago in range(window_days)
            )
            exact_count = len(set().union(*daily_user_sets))
            assert abs(approx_count - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def test_approx_amount_quantiles_within_error_bounds(spark, folder):
    feed_pdf = run_reference_query(folder, "ingest_feed")
    amounts_by_type = defaultdict(list)
    for transaction_type, amount in zip(
        feed_pdf.transaction_type, feed_pdf.amount, strict=True
    ):
        if math.isfinite(amount):
            amounts_by_type[transaction_type].append(abs(amount))
    assert_percentiles(
        estimates.approx_amount_quantiles(spark, folder), amounts_by_type, 5
    )


def assert_heavy_users(result_df, exact_counts: pd.Series):
    daily_totals = exact_counts.groupby(level=0).sum()
    shares = exact_counts / exact_counts.groupby(level=0).transform("sum")
    rows = collect_sorted_rows(result_df)
    reported_keys = {(date, user_id) for date, user_id, _, _ in rows}
    assert (
        set(shares[shares >= 0.01].index)
        <= reported_keys
        <= set(shares[shares >= 0.005].index)
    )
    for date, user_id, approx_count, total in rows:
        assert (
            total == daily_totals[date]
            and abs(approx_count - exact_counts[date, user_id]) <= 0.005 * total
        )


def test_approx_heavy_users_within_error_bounds(spark, folder):
    exact_counts = (
        run_reference_query(folder, "ingest_feed")
        .groupby(["event_date", "user_id"])
        .size()
    )
    assert_heavy_users(estimates.approx_heavy_users(spark, folder), exact_counts)


def test_saturated_sketches_stay_within_error_bounds(spark):
    user_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 211 = 0 THEN -2 ELSE id END AS user_id"
    feed_df = spark.range(300_000).selectExpr(
        user_id_expr, "DATE '2025-05-01' AS event_date"
    )
    exact_counts = (
        feed_df.toArrow().to_pandas().groupby(["event_date", "user_id"]).size()
    )
    assert_heavy_users(sketches.heavy_users(feed_df), exact_counts)
    assert sketches.active_users(feed_df).first().users_1d == pytest.approx(
        len(exact_counts), rel=0.03
    )


def test_audit_sample_is_unbiased_and_deterministic(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    payouts_pdf = run_reference_query(data_dir, "interest_payouts")[
        ["date", "user_id", "balance"]
    ]
    sample_table = payout_audit_sample(spark, data_dir).toArrow()
    assert collect_sorted_rows(sample_table) == collect_sorted_rows(
        payout_audit_sample(spark, data_dir)
    )
    sample_pdf = sample_table.to_pandas().merge(payouts_pdf, validate="one_to_one")
    daily_counts = payouts_pdf.groupby("date").size()
    assert sample_pdf.groupby("date").size().equals(daily_counts.clip(upper=20))
    assert (sample_pdf.day_payouts == sample_pdf.date.map(daily_counts)).all()
    for column in ("user_id", "balance"):
        medians = sample_pdf.date.map(payouts_pdf.groupby("date")[column].median())
        assert 0.4 < (sample_pdf[column] > medians).mean() < 0.6


def test_audit_sample_includes_all_payouts_on_low_volume_dates(spark, awkward_dir):
    expected_sql = f"""
        SELECT date, user_id, balance, balance * 0.001, count(*) OVER (PARTITION BY date) AS size
        FROM ({SQL_DEFINITIONS["interest_payouts"]}) QUALIFY size <= 20
    """
    sample_df = payout_audit_sample(spark, str(awkward_dir)).where("day_payouts <= 20")
    assert_same_rows(sample_df, query_files(awkward_dir, expected_sql))


def test_outflow_risk_is_comparable_to_recent_count_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    feed_pdf = run_reference_query(data_dir, "ingest_feed")
    outflows_pdf = feed_pdf[feed_pdf.transaction_type.isin(OUTFLOW_TYPES)]
    in_holdout = outflows_pdf.event_date.between(may(25), may(31))
    in_lookback = outflows_pdf.event_date.between(
        may(25) - datetime.timedelta(28), may(24)
    )

    result_pdf = estimates.outflow_risk_model(spark, data_dir).toArrow().to_pandas()
    assert sorted(result_pdf.user_id) == sorted(
        set(feed_pdf.user_id[feed_pdf.event_date < may(25)])
    )
    assert result_pdf.had_outflow.equals(
        result_pdf.user_id.isin(outflows_pdf.user_id[in_holdout])
    )
    recent_counts = result_pdf.user_id.map(
        outflows_pdf.user_id[in_lookback].value_counts()
    ).fillna(0)
    baseline_auc = compute_roc_auc(recent_counts, result_pdf.had_outflow)
    assert (
        compute_roc_auc(result_pdf.probability, result_pdf.had_outflow)
        >= baseline_auc - 0.02
    )
    assert (
        (result_pdf.probability - result_pdf.had_outflow) ** 2
    ).mean() < result_pdf.had_outflow.var(ddof=0)


def test_outflow_risk_has_no_leakage_from_holdout_week(spark, awkward_dir):
    feed_df = Inputs(spark, str(awkward_dir)).feed()
    with_holdout, without_holdout = (
        collect_sorted_rows(
            outflow_risk.predict_outflows(df, may(25)).drop("had_outflow")
        )
        for df in (feed_df, feed_df.where(f"event_date < '{may(25)}'"))
    )
    assert with_holdout == without_holdout
    assert all(0 < probability < 1 for _, probability in with_holdout)


def test_cost_forecast_is_accurate_on_holdout_week(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    daily_costs = (
        run_reference_query(data_dir, "interest_payouts").groupby("date").balance.sum()
        * 0.001
    )
    dates, forecast, actual = zip(
        *collect_sorted_rows(estimates.interest_cost_forecast(spark, data_dir)),
        strict=True,
    )
    assert list(dates) == [may(day) for day in range(25, 32)]
    assert list(actual) == pytest.approx(list(daily_costs[list(dates)]))
    assert np.abs(np.subtract(forecast, actual)).sum() <= 0.1 * sum(actual)


def test_cost_forecast_extrapolates_trend_and_ignores_future_data(spark):
    rows = [(may(day), 100.0 + day) for day in range(1, 22)] + [
        (may(3), math.nan),
        (may(22), 9e9),
    ]
    payouts_df = spark.createDataFrame(rows, "date date, interest_amount double")
    result = collect_sorted_rows(
        cost_forecast.forecast_cost(payouts_df, may(22), days=2)
    )
    assert result == [
        (may(22), pytest.approx(122), 9e9),
        (may(23), pytest.approx(123), 0),
    ]


def test_cost_forecast_uses_full_history_and_is_robust_to_mistyped_year(spark):
    def run_forecast(*extra_rows: tuple) -> float:
        rows = [
            (may(1) - datetime.timedelta(days_ago), 100.0) for days_ago in range(1, 90)
        ]
        payouts_df = spark.createDataFrame(
            [*rows, *extra_rows], "date date, interest_amount double"
        )
        return (
            cost_forecast.forecast_cost(payouts_df, may(1), days=1)
            .first()
            .forecast_cost
        )

    assert run_forecast() == pytest.approx(100)
    assert run_forecast((may(1) - datetime.timedelta(84), 500.0)) != pytest.approx(100)
    assert run_forecast((datetime.date(1925, 5, 1), 100.0)) == pytest.approx(
        100, rel=0.2
    )


def test_segments_have_low_within_cluster_variance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    feed_pdf = run_reference_query(data_dir, "ingest_feed")
    feed_pdf = feed_pdf.assign(
        size=feed_pdf.amount.abs(), out=feed_pdf.transaction_type.isin(OUTFLOW_TYPES)
    )
    usage_pdf = feed_pdf.groupby("user_id").agg(
        {"event_date": "nunique", "size": "mean", "out": "mean"}
    )

    result_pdf = (
        estimates.wallet_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("user_id")
    )
    assert np.allclose(
        result_pdf[["active_days", "mean_amount", "outflow_share"]], usage_pdf
    )
    features = np.column_stack(
        [np.log1p(usage_pdf.event_date), np.log1p(usage_pdf["size"]), usage_pdf.out]
    )
    features /= features.std(axis=0)
    labels = result_pdf.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * features.size


def test_identical_wallets_get_same_segment(spark):
    feed_df = create_clean_feed(
        spark,
        [make_feed_row(1, 1, 5), make_feed_row(2, 1, 5), make_feed_row(2, 2, "NaN")],
    )
    assert collect_sorted_rows(segments.segment_wallets(feed_df)) == [
        (1, 1, 5, 0, 0),
        (2, 1, 5, 0, 0),
    ]


def test_anomaly_detection_uses_per_wallet_baseline(spark):
    rng = random.Random(5)
    history_rows = [
        make_feed_row(
            user_id,
            f"{may(day)} 13:{minute:02}:00",
            round(typical_amount * rng.uniform(0.5, 2), 2),
        )
        for user_id, typical_amount in ((1, 20), (2, 5000))
        for day in range(1, 21)
        for minute in range(8)
    ]
    new_rows = [make_feed_row(user_id, 21, 5000) for user_id in (1, 2, 3)] + [
        make_feed_row(2, "2025-05-21 03:00:00", 5000)
    ]
    anomalies_df = anomalies.detect_unusual_transactions(
        create_clean_feed(spark, history_rows + new_rows)
    )
    assert collect_sorted_rows(anomalies_df.select("user_id", "reason")) == [
        (1, "amount"),
        (2, "time"),
    ]


def test_typical_amount_and_time_share_use_only_prior_days(spark, awkward_dir):
    valid_df, _ = split_by_validity(Inputs(spark, str(awkward_dir)).raw_feed())
    rows = collect_sorted_rows(
        valid_df.select("user_id", "event_time", "transaction_type", "amount")
    )
    expected = []
    for user_id, event_time, transaction_type, _ in rows:
        prior_rows = [
            row
            for row in rows
            if row[0] == user_id and row[1].date() < event_time.date()
        ]
        same_direction_amounts = [
            row[3]
            for row in prior_rows
            if (row[2] in OUTFLOW_TYPES) == (transaction_type in OUTFLOW_TYPES)
        ]
        typical_amount = (
            statistics.geometric_mean(1 + abs(a) for a in same_direction_amounts) - 1
            if same_direction_amounts
            else None
        )
        time_bucket_count = sum(
            row[1].hour // 4 == event_time.hour // 4 for row in prior_rows
        )
        if prior_rows:
            expected.append(
                (
                    user_id,
                    event_time,
                    transaction_type,
                    typical_amount,
                    (time_bucket_count + 0.5) / (len(prior_rows) + 3),
                )
            )
    scored_df = anomalies.detect_unusual_transactions(
        valid_df, min_history=1, rarest_share=1
    )
    columns = [
        "user_id",
        "event_time",
        "transaction_type",
        "typical_amount",
        "time_share",
    ]
    assert_same_rows(scored_df.select(*columns), expected)


def test_anomaly_detection_flags_most_decimal_point_errors(spark, data_root):
    valid_df, _ = split_by_validity(Inputs(spark, str(data_root / "sf0.01")).raw_feed())
    # Inject synthetic errors by shifting the decimal point three places.
    is_corrupted = expr("cdc_sequence_num % 97 = 0 AND event_time > '2025-05-10'")
    feed_df = valid_df.withColumn(
        "amount", col("amount") * when(is_corrupted, 1000).otherwise(1)
    )
    detected_df = anomalies.detect_unusual_transactions(feed_df).where(is_corrupted)
    assert detected_df.count() > 0.5 * feed_df.where(is_corrupted).count()


def test_anomaly_detection_has_low_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    anomaly_count = estimates.unusual_transactions(spark, data_dir).count()
    assert 0 < anomaly_count < 0.01 * len(run_reference_query(data_dir, "ingest_feed"))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_DEFINITIONS.keys()))
def test_query_handles_empty_input(request, side_by_side, spark, empty_dir, name):
    rows = side_by_side(
        request, lambda name: collect_sorted_rows(QUERIES[name](spark, str(empty_dir)))
    )
    zero_cost_week = [(may(day), 0, 0) for day in range(25, 32)]
    assert rows == (zero_cost_week if name == "interest_cost_forecast" else [])
