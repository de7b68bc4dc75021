"""Tests for physical plan structure, which determines query cost on a large cluster."""

import re

import pytest

from tests.support import get_executed_plan, create_isolated_session
from tillbook.plans.catalog import named_queries

QUERIES = named_queries()


@pytest.fixture(scope="module")
def plan_of(spark, awkward_dir):
    """Return a function that plans a query with auto-broadcast off, to mimic large inputs."""
    session = create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    )
    return lambda name: get_executed_plan(QUERIES[name](session, str(awkward_dir)))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange (hash|range)partitioning", plan))


def find_feed_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan .*wallet_cdc\.parquet.*", plan)


def test_cleaning_has_no_shuffles_and_parses_each_value_once(plan_of):
    plan = plan_of("ingest_feed")
    assert count_shuffles(plan) == 0
    assert plan.count("RLIKE") == len(["event_time", "amount"])


def test_payouts_use_two_shuffles_and_broadcast_only_rates(plan_of):
    plan = plan_of("interest_payouts")
    (scan,) = find_feed_scans(plan)
    assert (
        "struct<event_time:string,user_id:bigint,amount:string,transaction_type:string>"
        in scan
    )
    assert len(re.findall(r"- Exchange hashpartitioning\(user_id", plan)) == 2
    assert plan.count("- Window") == plan.count("- BroadcastExchange") == 1


def test_ordered_history_is_sorted_across_range_partitions(spark, awkward_dir):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    rows = QUERIES["history_in_date_order"](session, str(awkward_dir)).collect()
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize(
    "name",
    [
        "daily_funds_held",
        "deposit_aging",
        "dormant_wallets",
        "history_every_day",
        "interest_effective_rates",
        "interest_every_day",
        "interest_operation_adjustments",
        "interest_threshold_costs",
        "monthly_statements",
        "overdraft_spells",
        "payout_audit_sample",
        "stable_balances",
    ],
)
def test_reports_scan_feed_once_without_cross_joins_or_python_udfs(
    request, side_by_side, plan_of, name
):
    plan = side_by_side(request, plan_of)
    assert len(find_feed_scans(plan)) == 1
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
