"""Shared test data builders and assertion helpers."""

import datetime
import math
from collections.abc import Iterable
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_feed
from tillbook.sources.scratch import SCRATCH_SETTING

RAW_SCHEMA = pa.schema(
    {
        "event_time": pa.string(),
        "user_id": pa.int64(),
        "account_id": pa.int64(),
        "amount": pa.string(),
        "transaction_type": pa.string(),
        "cdc_operation": pa.string(),
        "cdc_sequence_num": pa.int64(),
        "source_system": pa.string(),
    }
)


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session. Its time zone is far from UTC and has DST, which must not affect results."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "200")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    if not spark.conf.get(SCRATCH_SETTING, None):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_isolated_session(
    spark: SparkSession, settings: dict[str, object]
) -> SparkSession:
    """Create a new session on the same SparkContext so ``settings`` do not affect other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop_after(target: object, method_name: str) -> AbstractContextManager:
    """Patch a method to raise :class:`SimulatedCrash` after the original call completes."""
    original = getattr(target, method_name)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash

    return mock.patch.object(target, method_name, call_then_crash)


def list_data_files(directory: str) -> set[Path]:
    files = set(Path(directory).rglob("*.parquet"))
    assert files
    return files


def count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def may(day: int) -> datetime.date:
    return datetime.date(2025, 5, day)


def make_feed_row(
    user: int | str | None,
    day_or_timestamp: int | str | None,
    amount: object,
    **overrides: object,
) -> dict:
    """Build a synthetic raw feed row.

    ``day_or_timestamp`` is a day of May 2025 or a timestamp string. The transaction type is
    derived from the sign of ``amount``.
    """
    return {
        "event_time": (
            f"{may(day_or_timestamp)} 12:00:00"
            if isinstance(day_or_timestamp, int)
            else day_or_timestamp
        ),
        "user_id": user,
        "account_id": 1,
        "amount": None if amount is None else str(amount),
        "transaction_type": "WITHDRAWAL" if str(amount).startswith("-") else "DEPOSIT",
        "cdc_operation": "INSERT",
        "cdc_sequence_num": None,
        "source_system": "app",
        **overrides,
    }


def raw_feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), RAW_SCHEMA))


def create_clean_feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_feed(raw_feed(spark, rows))


def write_table(
    path: Path, rows: Iterable[dict], schema: pa.Schema | None = RAW_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def query_files(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            for column in result.columns
        )
        result = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert rows match as multisets, treating NaNs as equal and allowing floating-point error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan, including subqueries."""
    df.collect()
    plan_lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.12g}"))
        return (1, value)

    return [value_sort_key(value) for value in row]
