"""Tests that the ledger avoids recomputation and leaves no stale state for later runs."""

import math
from unittest import mock

import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_feed_row,
    may,
    stop_after,
    write_table,
)
from tillbook.jobs.ledger import (
    HISTORY,
    Ledger,
    LedgerSources,
    computed_once,
    run_ledger,
    store_transactions,
)
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.tables import Table
from tillbook.terms import InterestTerms

# Synthetic data with a duplicate row, null and unparseable values, and a NaN amount.
FEED = [
    *[make_feed_row(1, 1, 100)] * 2,
    make_feed_row(1, 2, -50, transaction_type=None),
    make_feed_row(1, 3, -25),
    make_feed_row(1, 4, 75),
    make_feed_row(2, 1, "NaN"),
    make_feed_row(None, 1, 500),
    make_feed_row(3, None, 500),
    make_feed_row(3, "soon", 500),
    make_feed_row(3, 1, None),
]
NAN_ROW = (2, may(1), math.nan)


def make_wallet_1_rows(*amounts: tuple[int, float]) -> list[tuple]:
    return [(1, may(day), amount) for day, amount in amounts]


BALANCES = [
    *make_wallet_1_rows((1, 200.0), (2, 150.0), (3, 125.0), (4, 200.0)),
    NAN_ROW,
]
ENTRIES = [
    *make_wallet_1_rows((1, 100.0), (1, 100.0), (2, -50.0), (3, -25.0), (4, 75.0)),
    NAN_ROW,
]
PAYOUTS = [*make_wallet_1_rows((1, 0.2), (2, 0.15), (3, 0.125)), NAN_ROW]


@pytest.fixture
def feed_file(tmp_path):
    return tmp_path / "feed.parquet"


@pytest.fixture
def sources(feed_file):
    return LedgerSources([write_table(feed_file, FEED)])


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"))


def get_uncached_operators(df) -> set[str]:
    """Return the optimized plan's operator names, excluding those upstream of cached data."""

    def walk(node):
        yield node.nodeName()
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return set(walk(df.select("*")._jdf.queryExecution().optimizedPlan()))


@pytest.fixture
def recomputing_writes(monkeypatch):
    """Record whether each table write needs an uncached file scan, aggregation or window."""
    recompute_flags = []

    def spy_on(table_cls, method_name):
        original = getattr(table_cls, method_name)

        def spy(table, rows, *args, **kwargs):
            recompute_flags.append(
                bool(
                    get_uncached_operators(rows)
                    & {"LogicalRelation", "Aggregate", "Window"}
                )
            )
            return original(table, rows, *args, **kwargs)

        monkeypatch.setattr(table_cls, method_name, spy)

    spy_on(Table, "overwrite")
    spy_on(Table, "append_once")
    spy_on(KeyedTable, "apply")
    return recompute_flags


def test_feed_is_read_once_for_both_tables_and_state(
    feed_file, sources, ledger, recomputing_writes
):
    original_stamp = ledger.history.stamp

    def stamp_and_truncate_feed(metadata):
        original_stamp(metadata)
        write_table(feed_file, [])

    with mock.patch.object(ledger.history, "stamp", stamp_and_truncate_feed):
        run_ledger(sources, ledger, keep_state=True)
    assert_same_rows(ledger.history.read(), BALANCES)
    assert_same_rows(ledger.transactions.read(), ENTRIES + PAYOUTS)
    assert_same_rows(ledger.state().days.read(), BALANCES)
    assert_same_rows(ledger.state().entries.read(), ENTRIES)
    assert recomputing_writes == [False] * 4


def test_retry_reuses_cache_from_failed_attempt(
    spark, sources, ledger, recomputing_writes
):
    with computed_once(sources.feed(spark)):
        with stop_after(ledger.history, "stamp"), pytest.raises(SimulatedCrash):
            run_ledger(sources, ledger)
        store_transactions(sources, ledger.transactions)
        run_ledger(sources, ledger)
    assert_same_rows(ledger.transactions.read(), ENTRIES + PAYOUTS)
    assert recomputing_writes == [False] * 4


@pytest.mark.parametrize(
    ("feed", "expected"),
    [(FEED, ENTRIES + PAYOUTS), ([], [])],
    ids=["odd rows", "no rows"],
)
def test_restart_applies_new_terms_without_recomputing_balances(
    feed_file, ledger, feed, expected
):
    paths = [write_table(feed_file, feed)]
    operators = set()
    original_overwrite = ledger.transactions.overwrite

    def spy(rows, **metrics):
        operators.update(get_uncached_operators(rows))
        return original_overwrite(rows, **metrics)

    strict_sources = LedgerSources(paths, terms=InterestTerms(minimum_balance=1000))
    run_ledger(strict_sources, ledger, run_id="stopped", stop_after=HISTORY)
    with mock.patch.object(ledger.transactions, "overwrite", spy):
        run_ledger(LedgerSources(paths), ledger, run_id="stopped")
    assert_same_rows(ledger.transactions.read(), expected)
    assert operators and not operators & {"Aggregate", "Window"}


def test_restart_recomputes_if_feed_has_new_file(feed_file, ledger):
    sources = LedgerSources([str(feed_file)])
    write_table(feed_file / "first.parquet", FEED[1:])
    run_ledger(sources, ledger, run_id="stopped", stop_after=HISTORY)
    write_table(feed_file / "late.parquet", FEED[:1])
    run_ledger(sources, ledger, run_id="stopped")
    assert_same_rows(ledger.transactions.read(), ENTRIES + PAYOUTS)


def test_restart_recomputes_if_saved_state_is_missing(sources, ledger):
    run_ledger(sources, ledger, run_id="stopped", stop_after=HISTORY)
    ledger.history.stamp(ledger.history.read_stamp() | {"unmoved": "state/expired"})
    run_ledger(sources, ledger, run_id="stopped")
    assert_same_rows(ledger.transactions.read(), ENTRIES + PAYOUTS)


def test_nan_balance_earns_interest_when_no_other_exceeds_minimum(feed_file, ledger):
    run_ledger(
        LedgerSources([write_table(feed_file, [make_feed_row(2, 1, "NaN")])]), ledger
    )
    assert_same_rows(ledger.transactions.read(), [NAN_ROW] * 2)


def test_new_run_after_failure_rereads_feed(feed_file, sources, ledger):
    with stop_after(ledger.history, "stamp"), pytest.raises(SimulatedCrash):
        run_ledger(sources, ledger)
    write_table(feed_file, [make_feed_row(5, 1, 7)])
    run_ledger(sources, ledger)
    for table in ledger.tables.values():
        assert_same_rows(table.read(), [(5, may(1), 7.0)])
