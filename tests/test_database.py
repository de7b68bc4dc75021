"""Tests for copying tables over JDBC, using a Derby database embedded in the Spark process."""

import math
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, make_feed_row, may, write_table
from tillbook.errors import StepFailedError
from tillbook.jobs.ledger import (
    HISTORY,
    TRANSACTIONS,
    Ledger,
    LedgerSources,
    copy_to_database,
    run_ledger,
)
from tillbook.sources.database import Database

NON_NEGATIVE_BALANCE_DDL = """
    CREATE TABLE wallet_history (user_id BIGINT, date DATE, balance DOUBLE CHECK (balance >= 0))
"""


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"))


def create_sources(tmp_path, *rows):
    return LedgerSources([write_table(tmp_path / f"feed-{len(rows)}.parquet", rows)])


def test_reads_config_from_environment_and_hides_secrets_in_repr():
    assert Database.from_environment({}) is None
    # The URL and credentials are dummy test values.
    database = Database.from_environment(
        {
            "TILLBOOK_JDBC_URL": "jdbc:postgresql://db.invalid/ledger?password=made-up",
            "TILLBOOK_JDBC_USER": "clerk",
            "TILLBOOK_JDBC_PASSWORD": "made-up",
            "TILLBOOK_JDBC_CONNECTIONS": "3",
        }
    )
    assert (database.user, database.password, database.connections) == (
        "clerk",
        "made-up",
        3,
    )
    assert database.jdbc_class == "org.postgresql.Driver"
    assert "made-up" not in repr(database)


def test_embedded_database_raises_on_cluster():
    cluster_session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(RuntimeError, match="TILLBOOK_JDBC_URL"):
        Database.embedded(cluster_session)


def test_round_trip_preserves_double_values(spark, database):
    values = [0.1, 0.1, -0.0, 1e300, None, math.nan, math.inf, -math.inf]
    rows = [(may(1 + index // 2), value) for index, value in enumerate(values)]
    amounts_df = spark.createDataFrame(rows, "date date, amount double")
    assert database.replace_rows("amounts", amounts_df) == len(rows)
    assert_same_rows(database.read(spark, "amounts"), rows)


def test_copy_overwrites_rows_and_preserves_table_definition(
    spark, tmp_path, database, ledger
):
    with database.transaction(spark) as txn:
        txn.execute(NON_NEGATIVE_BALANCE_DDL)
        txn.execute("INSERT INTO wallet_history VALUES (9, '2020-01-01', 9)")
    report = run_ledger(
        create_sources(tmp_path, make_feed_row(1, 1, 200), make_feed_row(1, 1, 200)),
        ledger,
        database,
    )
    assert (
        report.copied
        == copy_to_database(ledger, database)
        == {HISTORY: 1, TRANSACTIONS: 3}
    )
    for name, table in ledger.tables.items():
        assert_same_rows(database.read(spark, name), table.read())
    with pytest.raises(StepFailedError, match="copy wallet_history"):
        run_ledger(create_sources(tmp_path, make_feed_row(1, 1, -5)), ledger, database)


def test_incomplete_run_is_not_copied_to_database(spark, tmp_path, database, ledger):
    sources = create_sources(tmp_path, make_feed_row(1, 1, 200))
    run_ledger(sources, ledger)
    run_ledger(sources, ledger, database, stop_after=HISTORY)
    with pytest.raises(StepFailedError, match="check stored tables"):
        copy_to_database(ledger, database)
    with database.transaction(spark) as txn:
        assert not txn.has_table(HISTORY)
