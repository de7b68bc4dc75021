"""Tests for balance and interest rules, with one small example per rule."""

import datetime
import logging
import math

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    assert_same_rows,
    make_feed_row,
    create_clean_feed,
    may,
    collect_sorted_rows,
    write_table,
)
from tillbook.operators import interest_variants
from tillbook.operators.history import (
    FLAGGED_COLUMNS,
    with_movements_from_feed,
    flagged_days,
    flagged_days_from,
    wallet_history,
)
from tillbook.operators.interest import payouts
from tillbook.operators.interest_reports import top_earners
from tillbook.operators.transactions import all_transactions
from tillbook.sources.inputs import Inputs
from tillbook.sources.rates import load_rates, read_rates
from tillbook.terms import InterestTerms


def get_payout_days(spark, entries, **options) -> list[int]:
    payouts_df = payouts(flagged_days(create_clean_feed(spark, entries)), **options)
    return [date.day for (date,) in collect_sorted_rows(payouts_df.select("date"))]


def test_history_requires_only_user_date_and_amount(spark):
    rows = [(7, "2025-05-01", 80.0), (7, "2025-05-04", 45.5), (7, "2025-05-04", -25.5)]
    feed = spark.createDataFrame(rows, "user_id long, event_date string, amount double")
    assert collect_sorted_rows(wallet_history(feed)) == [
        (7, may(1), 80.0),
        (7, may(4), 100.0),
    ]


def test_balance_uses_amount_sign_regardless_of_transaction_type(spark):
    feed = create_clean_feed(
        spark, [make_feed_row(1, 1, 30, transaction_type="WITHDRAWAL")]
    )
    assert collect_sorted_rows(wallet_history(feed)) == [(1, may(1), 30.0)]


@pytest.mark.parametrize(
    "entries, expected",
    [
        pytest.param(
            [make_feed_row(1, 1, "0.1")] * 1000, [], id="exactly 100 does not pay"
        ),
        pytest.param(
            [make_feed_row(1, 1, "100.0001")], [1], id="anything above 100 pays"
        ),
        pytest.param(
            [make_feed_row(1, 1, "NaN"), make_feed_row(1, 2, 1)],
            [1, 2],
            id="NaN pays from then on",
        ),
        pytest.param(
            [make_feed_row(1, 1, 500), make_feed_row(1, 1, -1)],
            [1],
            id="an outflow spares its own day",
        ),
        pytest.param(
            [
                make_feed_row(1, 1, 500),
                make_feed_row(1, 2, -1),
                make_feed_row(1, 9, 1),
                make_feed_row(1, 10, 1),
            ],
            [1, 2, 10],
            id="an outflow costs the next active day however late",
        ),
        pytest.param(
            [
                make_feed_row(1, 1, 500, transaction_type="TRANSFER_OUT"),
                make_feed_row(1, 2, 1),
            ],
            [1],
            id="the type makes an outflow whatever the sign",
        ),
        pytest.param(
            [
                make_feed_row(1, 1, 500, transaction_type="withdrawal"),
                make_feed_row(1, 2, -1, transaction_type=None),
                make_feed_row(1, 3, 1),
            ],
            [1, 2, 3],
            id="other spellings and null are no outflows",
        ),
        pytest.param(
            [make_feed_row(2, 1, -5), make_feed_row(1, 2, 500)],
            [2],
            id="users are independent",
        ),
    ],
)
def test_payout_eligibility(spark, entries, expected):
    assert get_payout_days(spark, entries) == expected


def test_terms_set_minimum_balance_and_default_rate(spark):
    daily_balances = flagged_days(
        create_clean_feed(spark, [make_feed_row(1, 1, 10), make_feed_row(1, 2, 10)])
    )
    payouts_df = payouts(
        daily_balances, terms=InterestTerms(minimum_balance=10, default_rate=0.5)
    )
    assert collect_sorted_rows(payouts_df) == [(1, may(2), 20.0, 0.5, True, 10.0)]


def test_external_history_earns_interest_on_days_without_feed_rows(spark):
    balances = [(3, "2025-05-01", 400.0), (3, "2025-05-03", 400.0)]
    history = spark.createDataFrame(
        balances, "user_id long, date string, balance double"
    )
    feed = create_clean_feed(spark, [make_feed_row(3, 1, 400), make_feed_row(3, 2, -1)])
    assert_same_rows(
        all_transactions(feed, payouts(with_movements_from_feed(history, feed))),
        [(3, may(1), 400.0), (3, may(2), -1.0), (3, may(1), 0.4), (3, may(3), 0.4)],
    )


@pytest.mark.parametrize(
    "first", [datetime.date(2025, 1, 1), may(2), may(10), may(31)], ids=str
)
def test_flagged_days_from_start_date_match_full_computation(spark, awkward_dir, first):
    feed = Inputs(spark, str(awkward_dir)).feed()
    expected = flagged_days(feed).where(f"date >= '{first}'").select(*FLAGGED_COLUMNS)
    assert_same_rows(flagged_days_from(feed, first), expected)


def test_rates_are_deduplicated_to_highest_per_date(spark, tmp_path, caplog):
    published_rates = [
        ("2025-05-01", "0.002"),
        ("2025-05-01", "0.003"),
        ("2025-05-02", "0"),
    ]
    rows = [
        {"date": date, "rate": rate, "balance": 1} for date, rate in published_rates
    ]
    with caplog.at_level(logging.INFO, "tillbook"):
        rates = load_rates(spark, write_table(tmp_path / "rates.parquet", rows, None))
    assert (
        "3 usable rates" in caplog.text and "repeated dates: 2025-05-01" in caplog.text
    )
    daily_balances = flagged_days(
        create_clean_feed(
            spark,
            [make_feed_row(1, 1, 1000), make_feed_row(1, 2, 0), make_feed_row(1, 3, 0)],
        )
    )
    assert_same_rows(
        payouts(daily_balances, rates).select(
            "date", "used_default", "interest_amount"
        ),
        [(may(1), False, 3.0), (may(2), False, 0.0), (may(3), True, 1.0)],
    )


@pytest.mark.parametrize("name", ["", "rates.parquet", "*.parquet"])
def test_reads_typed_rates_from_directory_file_or_glob(spark, tmp_path, name):
    write_table(tmp_path / "rates.parquet", [{"date": may(1), "rate": 0.002}], None)
    assert collect_sorted_rows(read_rates(spark, f"{tmp_path}/{name}")) == [
        (may(1), 0.002)
    ]


@pytest.mark.parametrize(
    "location", [None, "absent", "only-markers", "no-rate.parquet"]
)
def test_missing_rates_warn_and_return_empty_dataframe(
    spark, tmp_path, caplog, location
):
    write_table(tmp_path / "no-rate.parquet", [{"date": "2025-05-01"}], None)
    (tmp_path / "only-markers").mkdir()
    (tmp_path / "only-markers" / "_SUCCESS").touch()
    assert read_rates(spark, location and str(tmp_path / location)).isEmpty()
    assert "going on without them" in caplog.text


def test_corrupt_rates_file_raises_instead_of_using_default_rate(spark, tmp_path):
    (tmp_path / "rates.parquet").write_text("a corrupt file, made up for the test")
    with pytest.raises(Py4JJavaError):
        read_rates(spark, str(tmp_path))


def test_compounding_can_raise_balance_above_minimum(spark):
    feed = create_clean_feed(
        spark, [make_feed_row(1, 1, 1000), make_feed_row(1, 2, -900)]
    )
    assert_same_rows(
        interest_variants.compounded_payouts(flagged_days(feed)),
        [(1, may(1), 1000.0, 1.0, 1.0), (1, may(2), 101.0, 0.101, 1.101)],
    )


def test_fractional_cents_carry_over_to_later_payouts(spark):
    feed = create_clean_feed(
        spark,
        [
            make_feed_row(1, 1, "103.3"),
            make_feed_row(1, 2, 0),
            make_feed_row(1, 3, "0.1"),
        ],
    )
    cents = interest_variants.to_whole_cents(payouts(flagged_days(feed)))
    assert collect_sorted_rows(cents) == [
        (1, may(1), 10, 0.33),
        (1, may(2), 10, 0.66),
        (1, may(3), 11, 0.0),
    ]


def test_top_earners_breaks_ties_by_user_id_regardless_of_payout_split(spark):
    split_entries = [make_feed_row(2, 1, "10000.1"), make_feed_row(2, 2, "10000.1")]
    entries = [
        make_feed_row(1, 1, "30000.3"),
        *split_entries,
        make_feed_row(3, 1, "30000.3"),
        make_feed_row(4, 1, "NaN"),
    ]
    ranking = top_earners(
        payouts(flagged_days(create_clean_feed(spark, entries))), places=4
    )
    assert_same_rows(
        ranking.select("place", "user_id", "interest_total"),
        [(1, 4, math.nan), (2, 1, 30.0003), (3, 2, 30.0003), (4, 3, 30.0003)],
    )
