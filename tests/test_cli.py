"""Tests for the CLI commands, run against the shared test SparkSession."""

import json
import shlex

import pyarrow as pa
import pytest

from tests.support import (
    RAW_SCHEMA,
    make_feed_row,
    may,
    collect_sorted_rows,
    write_table,
)
from tillbook import cli
from tillbook.jobs.state import IncrementalHistory
from tillbook.plans.catalog import named_queries
from tillbook.sources.database import URL_ENV_VAR, Database
from tillbook.streaming.runner import RAW_FEED_SCHEMA

TIME_ZONE_KEY = "spark.sql.session.timeZone"


@pytest.fixture
def tillbook(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command, checks its exit status and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    monkeypatch.delenv(URL_ENV_VAR, raising=False)

    def run_cli(command: str, status: int = 0) -> str:
        assert cli.main(shlex.split(command)) == status
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def feed(tmp_path):
    return write_table(
        tmp_path / "feed.parquet",
        [make_feed_row(1, 1, 200), make_feed_row(1, 2, "n/a")],
    )


def test_ledger_commands_end_to_end(spark, tillbook, feed, tmp_path, monkeypatch):
    ledger_arg = f"--ledger {tmp_path}/ledger"
    report = json.loads(tillbook(f"run --feed {feed} {ledger_arg} --default-rate 0.5"))
    assert report["written"]["transactions"] == {"row_count": 2, "total": 300}
    assert "false" in tillbook(f"audit --feed {feed} {ledger_arg}")

    feed_args = f"--feed {feed} {write_table(tmp_path / 'next.parquet', [make_feed_row(1, 2, -150)])}"
    assert json.loads(
        tillbook(f"backfill {feed_args} {ledger_arg} --first {may(1)}")
    ) == {"written": 2}
    close_report = json.loads(
        tillbook(f"close {feed_args} {ledger_arg} --first {may(2)}")
    )
    assert close_report == {"closed": ["2025-05-02"]}
    assert "50.0" in tillbook(
        f"sql {ledger_arg} 'SELECT max_by(balance, date) FROM wallet_history'"
    )

    tillbook(f"sync {ledger_arg}", status=1)
    monkeypatch.setenv(URL_ENV_VAR, Database.embedded(spark).url)
    assert json.loads(tillbook(f"sync {ledger_arg}")) == {
        "wallet_history": 2,
        "transactions": 3,
    }
    publish_report = json.loads(tillbook(f"publish {ledger_arg} --first {may(2)}"))
    assert publish_report == {"wallet_history": 1, "transactions": 1}


def test_stateful_ledger_needs_only_incremental_deliveries(tillbook, feed, tmp_path):
    def prepare_delivery_args(day: int) -> str:
        path = write_table(tmp_path / f"{day}.parquet", [make_feed_row(1, day, 100)])
        return f"--feed {path} --delivery-id {day}"

    ledger_arg = f"--ledger {tmp_path}/ledger"
    tillbook(f"run --feed {feed} {ledger_arg} --keep-state")
    update_report = json.loads(
        tillbook(f"update {prepare_delivery_args(2)} {ledger_arg}")
    )
    assert update_report == {"wallet_history": 1, "transactions": 2}
    tillbook(f"receive {prepare_delivery_args(3)} {ledger_arg}")
    assert json.loads(tillbook(f"close {ledger_arg} --first {may(3)}")) == {
        "closed": ["2025-05-03"]
    }
    tillbook(
        f"merge {prepare_delivery_args(4)} --table {tmp_path}/ledger/wallet_history",
        status=1,
    )
    assert tillbook(f"audit {ledger_arg}").count("true") == 3


def test_conf_options_propagate_to_hadoop_filesystems(spark, tmp_path, feed, capsys):
    """Mount a ViewFS path through ``--conf``, the same way an object store would be configured."""
    mount_key = "fs.viewfs.mounttable.made-up.link./in"
    original_time_zone = spark.conf.get(TIME_ZONE_KEY)
    command = f"run --feed viewfs://made-up/in/feed.parquet --ledger {tmp_path}/ledger"
    try:
        assert (
            cli.main(["--conf", f"{mount_key}=file://{tmp_path}", *command.split()])
            == 0
        )
    finally:
        spark.conf.set(TIME_ZONE_KEY, original_time_zone)
    assert (
        json.loads(capsys.readouterr().out)["written"]["wallet_history"]["row_count"]
        == 1
    )


def test_export_writes_to_target_path(spark, tillbook, awkward_dir, tmp_path, caplog):
    tillbook(
        f"query history_snapshot_diff --data {awkward_dir} --set target={tmp_path}/export"
    )
    assert (
        f"{tmp_path}/export" in caplog.text
        and spark.read.parquet(f"{tmp_path}/export").count()
    )


def test_single_table_commands(spark, tillbook, feed, tmp_path):
    validate_output = tillbook(
        f"validate --feed {feed} --valid {tmp_path}/a --quarantine {tmp_path}/b"
    )
    assert json.loads(validate_output)["bad_amount"] == 1
    assert json.loads(tillbook(f"append --feed {feed} --table {tmp_path}/c")) == {
        "appended": 1
    }
    merge_output = tillbook(
        f"merge --feed {feed} --table {tmp_path}/d --delivery-id first"
    )
    assert json.loads(merge_output) == {"changed_days": 1}
    assert json.loads(tillbook(f"compact --table {tmp_path}/c")) == {"compacted": []}
    tillbook(
        f"stream ingest --source {feed} --target {tmp_path}/e --checkpoint {tmp_path}/f"
    )
    assert spark.read.parquet(f"{tmp_path}/e").count() == 1


def test_supports_string_user_ids(spark, tillbook, tmp_path):
    schema = RAW_SCHEMA.set(1, pa.field("user_id", pa.string()))
    feed_path = write_table(
        tmp_path / "feed.parquet", [make_feed_row("u-1", 1, 200)], schema
    )
    tillbook(f"run --feed {feed_path} --ledger {tmp_path}/ledger")
    schema_ddl = RAW_FEED_SCHEMA.replace("user_id bigint", "user_id string")
    path_args = f"--source {feed_path} --target {tmp_path}/live --checkpoint {tmp_path}/checkpoint"
    tillbook(f"stream wallet-history {path_args} --schema '{schema_ddl}'")
    history_df = spark.read.parquet(f"{tmp_path}/ledger/wallet_history")
    assert collect_sorted_rows(history_df) == [("u-1", 200, may(1))]
    assert collect_sorted_rows(
        IncrementalHistory(spark, f"{tmp_path}/live").read()
    ) == [("u-1", may(1), 200)]


def test_export_is_idempotent(spark, tillbook, awkward_dir, monkeypatch):
    monkeypatch.setenv(URL_ENV_VAR, Database.embedded(spark).url)
    base_path = awkward_dir / "stored_history.parquet"
    changes_path = awkward_dir / "history_changes.parquet"
    command = f"export --base {base_path} --changes {changes_path}"
    assert json.loads(tillbook(command))["changes"] > 0
    assert json.loads(tillbook(command)) == {"changes": 0, "version": 41}


def test_query_applies_settings_and_writes_output(
    spark, tillbook, awkward_dir, tmp_path
):
    command = f"query interest_threshold_costs --data {awkward_dir}"
    tillbook(f"{command} --set minimums=7,70 --output {tmp_path}/costs")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/costs").select("threshold")
    ) == [(7,), (70,)]
    tillbook(f"{command} --set minimums=many", status=1)
    tillbook(f"{command} --set maximums=7", status=1)


def test_failed_step_is_logged_and_exits_nonzero(tillbook, tmp_path, caplog):
    tillbook(f"run --feed {tmp_path}/absent --ledger {tmp_path}/ledger", status=1)
    assert "step failed: read feed" in caplog.text


def test_list_describes_every_query(tillbook):
    lines = [line.split(maxsplit=1) for line in tillbook("list").splitlines()]
    assert [name for name, _ in lines] == list(named_queries())
