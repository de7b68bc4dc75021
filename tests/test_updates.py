"""Tests that incremental loads match a full rebuild, write only changes and are safe to retry."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_same_rows,
    list_data_files,
    make_feed_row,
    create_clean_feed,
    count_parquet_rows,
    collect_sorted_rows,
    stop_after,
    write_table,
)
from tillbook.errors import StepFailedError
from tillbook.jobs.compaction import compact, get_file_layout
from tillbook.jobs.ledger import Ledger, LedgerSources, run_ledger
from tillbook.jobs.state import IncrementalHistory
from tillbook.operators.history import wallet_history
from tillbook.sources import keyed
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.tables import Table

# On 3 May, wallet 1's interest and deposit are both 0.5. Wallet 2 has a mistyped amount.
FIRST_DELIVERY = [
    make_feed_row(1, 1, 499.5),
    make_feed_row(1, 3, 0.5),
    make_feed_row(2, 4, 100.04),
    make_feed_row(2, 4, 1e15),
    make_feed_row(3, 6, 7),
]
# The late-arriving zero-amount withdrawal invalidates that payout without changing any balance.
SECOND_DELIVERY = [
    make_feed_row(1, 2, 0, transaction_type="WITHDRAWAL"),
    make_feed_row(2, 4, -1e15),
    make_feed_row(4, 5, 200),
]
BEYOND_YEAR_9999 = make_feed_row(1, "9999-12-31T23:59:59-03:00", 5)


@pytest.fixture
def delivery(tmp_path):
    return LedgerSources([write_table(tmp_path / "second.parquet", SECOND_DELIVERY)])


@pytest.fixture
def ledger(spark, tmp_path):
    """Build a ledger from the first delivery, then empty the source file to prevent its reuse."""
    initial_ledger = Ledger(spark, str(tmp_path / "ledger"))
    initial_sources = LedgerSources(
        [write_table(tmp_path / "first.parquet", FIRST_DELIVERY)]
    )
    run_ledger(initial_sources, initial_ledger, keep_state=True)
    write_table(tmp_path / "first.parquet", [])
    return initial_ledger


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("rebuilt")
    rebuilt_ledger = Ledger(spark, str(base_dir / "ledger"))
    run_ledger(
        LedgerSources(
            [write_table(base_dir / "all.parquet", FIRST_DELIVERY + SECOND_DELIVERY)]
        ),
        rebuilt_ledger,
    )
    return rebuilt_ledger


def get_unchanged_days(table: Table, files_before: set[Path]) -> list[int]:
    return sorted(
        {
            int(file.parent.name[-2:])
            for file in files_before & list_data_files(table.path)
        }
    )


@pytest.mark.parametrize(
    "broadcast_users", [0, 100], ids=["large delivery", "small delivery"]
)
def test_merge_is_idempotent_and_writes_only_changed_rows(
    spark, tmp_path, monkeypatch, broadcast_users
):
    monkeypatch.setattr(keyed, "BROADCAST_USERS", broadcast_users)
    history = IncrementalHistory(spark, str(tmp_path))
    unaffected_rows = [make_feed_row(9, day, 1) for day in range(1, 9)]
    history.merge(create_clean_feed(spark, FIRST_DELIVERY + unaffected_rows), "first")
    files_before = list_data_files(history.path)
    for rows, batch_id in [
        (SECOND_DELIVERY, "second"),
        (SECOND_DELIVERY, "second"),
        (FIRST_DELIVERY, "first"),
        ([], "empty"),
    ]:
        history.merge(create_clean_feed(spark, rows), batch_id)
    full_feed = create_clean_feed(
        spark, FIRST_DELIVERY + unaffected_rows + SECOND_DELIVERY
    )
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        wallet_history(full_feed)
    )
    assert (
        files_before < list_data_files(history.path)
        and count_parquet_rows(list_data_files(history.path) - files_before) == 4
    )


def test_keyed_table_snapshots_periodically_and_ignores_failed_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "BATCHES_PER_COPY", 2)
    table = KeyedTable(spark, str(tmp_path), ["user_id"])
    for batch_id, (user_id, deleted) in enumerate(
        [(1, False), (2, False), (1, True), (3, False)]
    ):
        batch_df = spark.sql(
            f"SELECT {user_id} AS user_id, {batch_id} AS change, {deleted} AS deleted"
        )
        table.apply(batch_df, str(batch_id))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.apply(
            table.read().withColumn("change", raise_error("no").cast("int")), "failing"
        )
    assert collect_sorted_rows(table.read()) == [(2, 1), (3, 3)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }
    assert (
        collect_sorted_rows(table.changes("2")) == [(1, 2, True)]
        and table.changes("failing") is None
    )


@pytest.fixture
def appended(spark, tmp_path):
    """Create a feed table with one file for 1 May and four files of identical rows for 2 May."""
    table = Table(spark, str(tmp_path / "feed"), "event_date")
    for day in (1, 2, 2, 2, 2):
        table.append(create_clean_feed(spark, [make_feed_row(1, day, 5)] * 10))
    return table


def count_files_per_date(table: Table) -> list[int]:
    return [layout.files for layout in get_file_layout(table)]


def test_compaction_respects_target_size_and_skips_compacted_partitions(appended):
    rows = collect_sorted_rows(appended.read())
    files_before = list_data_files(appended.path)
    target_size = get_file_layout(appended)[1].size // 2 + 1
    assert compact(appended, target_size) == ["2025-05-02"] and count_files_per_date(
        appended
    ) == [1, 2]
    assert compact(appended, target_size) == []
    assert compact(appended) == ["2025-05-02"] and count_files_per_date(appended) == [
        1,
        1,
    ]
    assert compact(appended) == []
    assert collect_sorted_rows(appended.read()) == rows and get_unchanged_days(
        appended, files_before
    ) == [1]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(appended):
    rows = collect_sorted_rows(appended.read())
    with stop_after(appended, "replace"), pytest.raises(StepFailedError):
        compact(appended)
    assert_same_rows(appended.read(), rows)
    compact(appended)
    assert collect_sorted_rows(appended.read()) == rows and count_files_per_date(
        appended
    ) == [1, 1]
