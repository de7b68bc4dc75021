"""Tests for reports, using small inputs with hand-calculated expected results."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    make_feed_row,
    create_clean_feed,
    may,
    raw_feed,
    collect_sorted_rows,
)
from tillbook.operators import interest_variants, statements
from tillbook.operators.comparison import audit_ledger, reconcile
from tillbook.operators.feed_health import lateness, volume_alerts
from tillbook.operators.history import (
    forward_fill_balances,
    flagged_days,
    movement_days,
    wallet_history,
)
from tillbook.operators.interest_reports import daily_cost, effective_rates, run_metrics
from tillbook.operators.intraday import account_balances
from tillbook.operators.rates import empty_rates
from tillbook.operators.transfers import match_transfers, wallet_groups
from tillbook.operators.validation import fault_counts
from tillbook.operators.versions import commit_summary, net_changes, row_versions

HISTORY_SCHEMA = "user_id long, date date, balance double"
JUNE = datetime.date(2025, 6, 1)
JULY = datetime.date(2025, 7, 1)


def noon(day: int) -> datetime.datetime:
    return datetime.datetime(2025, 5, day, 12)


def make_cdc_row(sequence_num, user_id, day, amount, operation="INSERT"):
    return make_feed_row(
        user_id, day, amount, cdc_sequence_num=sequence_num, cdc_operation=operation
    )


def test_statements_include_inactive_months_and_skip_interest_after_outflow(spark):
    feed = create_clean_feed(
        spark,
        [
            make_feed_row(1, 1, 500),
            make_feed_row(1, 2, -100),
            make_feed_row(1, "2025-07-09", 50),
        ],
    )
    assert_same_rows(
        statements.monthly_statements(feed),
        [
            (1, may(1), 0, 500, -100, 400, 0.9),
            (1, JUNE, 400, 0, 0, 400, 0),
            (1, JULY, 400, 50, 0, 450, 0),
        ],
    )


def test_funds_held_includes_inactive_wallets_and_uses_exclusive_thresholds(spark):
    feed = create_clean_feed(
        spark,
        [
            make_feed_row(1, 1, 100),
            make_feed_row(2, 1, 150),
            make_feed_row(2, 3, -160),
            make_feed_row(3, 3, 0),
        ],
    )
    assert collect_sorted_rows(statements.funds_held(feed)) == [
        (may(1), 2, 250, 1, 0),
        (may(2), 2, 250, 1, 0),
        (may(3), 3, 90, 0, 1),
    ]


def test_overdraft_period_spans_inactive_days_and_ends_at_zero_balance(spark):
    rows = [
        make_feed_row(1, 1, -10),
        make_feed_row(1, 4, -5),
        make_feed_row(1, 6, 15),
        make_feed_row(1, 8, -1),
        make_feed_row(2, 10, 1),
    ]
    assert collect_sorted_rows(
        statements.overdraft_spells(create_clean_feed(spark, rows))
    ) == [
        (1, may(1), may(6), -15, 5),
        (1, may(8), None, -1, 3),
    ]


def test_dormancy_requires_thirty_inactive_days_and_balance_above_minimum(spark):
    rows = [
        make_feed_row(1, 1, 101),
        make_feed_row(2, 2, 101),
        make_feed_row(3, 1, 100),
        make_feed_row(4, 1, 500),
        make_feed_row(4, 31, 0),
    ]
    assert collect_sorted_rows(
        statements.dormant_wallets(create_clean_feed(spark, rows))
    ) == [(1, may(1), 30, 101)]


def test_outflows_consume_deposits_in_fifo_order(spark):
    rows = [
        make_feed_row(1, 1, -30),
        make_feed_row(1, 2, 100),
        make_feed_row(1, 3, 50),
        make_feed_row(1, 4, -90),
        make_feed_row(1, 5, 7),
    ]
    rows += [
        make_feed_row(1, 5, "NaN"),
        make_feed_row(2, 1, 10),
        make_feed_row(2, 6, -10),
    ]
    assert collect_sorted_rows(
        statements.deposit_ages(create_clean_feed(spark, rows))
    ) == [
        (1, may(3), 50, 30, 3),
        (1, may(5), 7, 7, 1),
    ]


def test_flow_totals_distinguish_null_keys_from_subtotals(spark):
    feed = create_clean_feed(
        spark,
        [
            make_feed_row(1, 1, 10),
            make_feed_row(1, 2, -4),
            make_feed_row(2, 2, 1, source_system=None),
        ],
    )
    assert collect_sorted_rows(statements.flow_totals(feed)) == [
        (0, None, None, None, 3, 2, 11, -4),
        (1, may(1), None, None, 3, 2, 11, -4),
        (2, may(1), None, None, 1, 1, 1, 0),
        (2, may(1), "app", None, 2, 1, 10, -4),
        (3, may(1), None, "DEPOSIT", 1, 1, 1, 0),
        (3, may(1), "app", "DEPOSIT", 1, 1, 10, 0),
        (3, may(1), "app", "WITHDRAWAL", 1, 1, 0, -4),
    ]


def test_transfer_legs_match_on_timestamp_and_absolute_amount(spark):
    def make_leg(user_id, day, amount):
        transaction_type = "TRANSFER_OUT" if amount < 0 else "TRANSFER_IN"
        return make_feed_row(user_id, day, amount, transaction_type=transaction_type)

    rows = [
        make_leg(1, 1, -5),
        make_leg(1, 1, -5),
        make_leg(2, 1, 5),
        make_leg(3, 1, 6),
        make_feed_row(4, 1, -6),
    ]
    feed = create_clean_feed(
        spark, [*rows, make_leg(5, 2, -5), make_leg(6, 2, -5), make_leg(1, 2, 5)]
    )
    assert collect_sorted_rows(match_transfers(feed)) == [
        (noon(1), 5, 1, 1, 1, 2, "matched"),
        (noon(1), 6, 0, 1, None, 3, "one_sided"),
        (noon(2), 5, 2, 1, None, 1, "ambiguous"),
    ]
    assert collect_sorted_rows(wallet_groups(feed)) == [(1, 1, 2), (2, 1, 2)]


def test_volume_alerts_trigger_above_double_or_below_half_of_baseline(spark):
    day_8_counts = {"silent": 0, "half": 1, "double": 4, "flood": 5, None: 9}
    rows = [
        make_feed_row(1, day, 1, source_system=source)
        for source, count in day_8_counts.items()
        for day in [*range(1, 8)] * 2 + [8] * count
    ]
    assert collect_sorted_rows(volume_alerts(create_clean_feed(spark, rows))) == [
        ("flood", may(8), 5, 2, "high"),
        ("silent", may(8), 0, 2, "low"),
    ]


def test_lateness_is_measured_against_event_date_high_watermark(spark):
    rows = [
        make_cdc_row(1, 1, 1, 1),
        make_cdc_row(2, 1, 5, 1),
        make_cdc_row(3, 1, 2, 1),
        make_cdc_row(4, 2, 2, 1),
    ]
    assert collect_sorted_rows(lateness(create_clean_feed(spark, rows))) == [
        ("app", 0, 2, 1),
        ("app", 3, 2, 2),
    ]


def test_committed_changes_are_classified_by_net_effect(spark):
    base = spark.createDataFrame([(1, may(1), 5.0), (2, may(1), 6.0)], HISTORY_SCHEMA)
    change_log = [
        (1, "insert", 1),
        (3, "update", 1),
        (3, "update", 1),
        (4, "delete", 1),
        (2, "delete", 2),
    ]
    changes = spark.createDataFrame(
        [
            (
                user_id,
                may(1),
                7.0,
                change_type,
                version,
                noon(version).replace(tzinfo=datetime.UTC),
            )
            for user_id, change_type, version in change_log
        ],
        f"{HISTORY_SCHEMA}, change_type string, commit_version long, committed_at timestamp",
    )
    assert collect_sorted_rows(commit_summary(base, changes)) == [
        (1, noon(1), 1, 1, 0, 3, 3),
        (2, noon(2), 0, 0, 1, 1, 2),
    ]
    assert collect_sorted_rows(
        net_changes(base, changes, since=0).select("user_id", "change_type")
    ) == [
        (1, "update"),
        (2, "delete"),
        (3, "insert"),
    ]
    expected_versions = [(1, 5, 0, 1), (1, 7, 1, None), (2, 6, 0, 2), (3, 7, 1, None)]
    assert (
        collect_sorted_rows(row_versions(base, changes).drop("date"))
        == expected_versions
    )
    replica = spark.createDataFrame(
        [(1, may(1), 5.5), (9, may(1), 6.0)], HISTORY_SCHEMA
    )
    assert collect_sorted_rows(reconcile(base, replica)) == [
        (may(1), 0, 1, 1, 1, False)
    ]


def test_inactive_days_lower_effective_rate(spark):
    feed = create_clean_feed(
        spark, [make_feed_row(1, 1, 1000), make_feed_row(2, 4, -5)]
    )
    expected = [(1, may(1), 4, 1, 1000, 1, 0.00025), (2, may(1), 1, 0, 0, 0, None)]
    assert_same_rows(effective_rates(feed), expected)
    filled_rows = [(1, may(day), 1000, day == 1) for day in range(1, 5)]
    assert collect_sorted_rows(forward_fill_balances(feed)) == [
        *filled_rows,
        (2, may(4), -5, True),
    ]


def test_eligibility_rule_variants_after_withdrawal_and_inactivity(spark):
    feed = create_clean_feed(
        spark,
        [make_feed_row(1, 1, 500), make_feed_row(1, 2, -100), make_feed_row(1, 5, 100)],
    )

    def collect_payouts(rule) -> list[tuple]:
        return collect_sorted_rows(
            rule(feed).select(F.day("date"), F.round("interest_amount", 9))
        )

    assert collect_payouts(interest_variants.calendar_day_payouts) == [
        (1, 0.5),
        (2, 0.4),
        (5, 0.5),
    ]
    assert collect_payouts(interest_variants.every_day_payouts) == [
        (1, 0.5),
        (2, 0.4),
        (4, 0.4),
        (5, 0.5),
    ]
    assert_same_rows(
        interest_variants.compare_unmoved_rules(flagged_days(feed)),
        [
            (False, True, True, 1, 1, 0.5),
            (True, True, False, 1, 1, 0.5),
            (True, True, True, 1, 1, 0.4),
        ],
    )
    costs = interest_variants.cost_by_minimum_balance(flagged_days(feed), [399, 400])
    assert_same_rows(costs, [(399, 2, 1, 0.9), (400, 1, 1, 0.5)])


def test_cumulative_interest_cost_resets_each_month(spark):
    rows = [
        make_feed_row(1, 30, 1000),
        make_feed_row(1, 31, 1000),
        make_feed_row(2, 31, 100),
        make_feed_row(1, "2025-06-01", 0),
    ]
    assert collect_sorted_rows(
        daily_cost(flagged_days(create_clean_feed(spark, rows)))
    ) == [
        (may(30), 1, 1, 1000, 0.001, 1, 1),
        (may(31), 2, 1, 2000, 0.001, 2, 3),
        (JUNE, 1, 1, 2000, 0.001, 2, 2),
    ]
    metrics = run_metrics(
        raw_feed(spark, [*rows, make_feed_row(None, 1, 5)]), empty_rates(spark)
    )
    assert collect_sorted_rows(metrics) == [(5, 4, 1, 2, 4, 0, 3, 7, 5, 2105)]


def test_account_balances_include_cutoff_timestamp_and_null_account(spark):
    feed = create_clean_feed(
        spark,
        [
            make_feed_row(1, 1, 5),
            make_feed_row(1, 2, 7, account_id=None),
            make_feed_row(1, 3, 100),
        ],
    )
    balances = account_balances(feed, lit(noon(2).replace(tzinfo=datetime.UTC)))
    assert collect_sorted_rows(balances) == [
        (1, None, 7, 1, noon(2), 12),
        (1, 1, 5, 1, noon(1), 12),
    ]


def test_row_is_counted_for_each_failed_check(spark):
    wrong_sign_row = make_feed_row(1, 1, -5, transaction_type="DEPOSIT")
    raw_df = raw_feed(
        spark,
        [
            make_feed_row(1, 1, 5),
            make_feed_row(1, 1, 5),
            make_feed_row(None, 1, "five"),
            wrong_sign_row,
        ],
    )
    assert collect_sorted_rows(fault_counts(raw_df)) == [
        (may(1), "app", 4, 0, 1, 1, 0, 1, 2, 0.5)
    ]


@pytest.mark.parametrize(
    ("payouts", "faults"),
    [
        ([(1, 0.5), (2, 0.4)], []),
        ([(2, 0.4)], [(1, "missing_payouts")]),
        ([], [(1, "missing_payouts"), (2, "missing_payouts")]),
        ([(1, 0.5), (2, 0.4), (2, 0.4)], [(2, "undue_payouts")]),
        ([(1, 0.5), (2, 0.4), (3, 0.45)], [(3, "undue_payouts")]),
        (
            [(1, 0.6), (2, 0.4), (4, 1.0)],
            [(1, "disagreeing"), (4, "only_in_transactions")],
        ),
    ],
    ids=["sound", "removed", "none at all", "doubled", "undue", "other faults"],
)
def test_audit_detects_incorrect_payouts(spark, payouts, faults):
    entries = [(1, 500.0), (2, -100.0), (3, 50.0)]
    feed = create_clean_feed(
        spark, [make_feed_row(1, day, amount) for day, amount in entries]
    )
    transactions = spark.createDataFrame(
        [(1, may(day), amount) for day, amount in entries + payouts], HISTORY_SCHEMA
    )
    transactions = transactions.withColumnRenamed("balance", "interest_amount")
    audit_rows = sorted(
        audit_ledger(wallet_history(feed), transactions, movement_days(feed)).collect()
    )
    findings = [
        (row.date.day, column)
        for row in audit_rows
        for column, value in row.asDict().items()
        if value == 1
    ]
    assert [
        finding for finding in findings if finding[1] not in ("agreeing", "in_order")
    ] == faults
    assert [row.date.day for row in audit_rows if not row.in_order] == [
        day for day, _ in faults
    ]
