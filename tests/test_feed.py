"""Tests for feed ingestion: value parsing, row filtering and supported schemas."""

import datetime
import math
from decimal import Decimal

import pyarrow as pa
import pytest

from tests.support import (
    RAW_SCHEMA,
    assert_same_rows,
    make_feed_row,
    create_clean_feed,
    may,
    raw_feed,
    collect_sorted_rows,
    create_isolated_session,
    write_table,
)
from tillbook.errors import MissingColumnsError
from tillbook.functions.parsing import read_date, read_instant, read_number
from tillbook.jobs.quarantine import quarantine_feed
from tillbook.operators.cleaning import FEED_COLUMNS
from tillbook.operators.feed_health import sequence_gaps
from tillbook.plans.feed import profile_daily_counts
from tillbook.sources.feed import read_feed
from tillbook.sources.tables import Table

EXPECTED_TIMESTAMP = datetime.datetime(2025, 5, 1, 10)

# The malformed values in these cases are synthetic.
TIMESTAMP_CASES = {
    "2025-05-01 10:00:00": EXPECTED_TIMESTAMP,
    "  2025-05-01T10:00:00Z ": EXPECTED_TIMESTAMP,
    "2025-05-01T07:00:00.000-03:00": EXPECTED_TIMESTAMP,
    "2025-05-01 15:30:00+0530": EXPECTED_TIMESTAMP,
    "2025-05-01 07:00:00 America/Sao_Paulo": EXPECTED_TIMESTAMP,
    "2025-05-01 10:00": EXPECTED_TIMESTAMP,
    "2025-05-01 10:00:00.123456789": EXPECTED_TIMESTAMP.replace(microsecond=123456),
    "2025-05-01": EXPECTED_TIMESTAMP.replace(hour=0),
    "2025-03-09 02:30:00": datetime.datetime(2025, 3, 9, 2, 30),
    "1969-12-31 23:59:59.5": datetime.datetime(1969, 12, 31, 23, 59, 59, 500000),
    **dict.fromkeys(
        [None, "", "now", "10:00:00", "T10:00:00", "2025", "2025-05", "20250501"]
    ),
    **dict.fromkeys(["01/05/2025", "2025-02-29", "0000-01-01", "2025-05-01 24:00:00"]),
    **dict.fromkeys(["2025-05-01T", "2025-05-01 10:00:00.", "2025-05-01 10:00:00\n"]),
    **dict.fromkeys(
        ["2025-05-01 10:00:00+25:00", "2025-05-01 10:00:00 oops", "2025-05-01 oops"]
    ),
    **dict.fromkeys(["2025-03-1", "2025-03-01 1:2:3", "2025-03-01 10:00:00 +3"]),
}
NUMBER_CASES = {
    "12.50": 12.5,
    " -3 ": -3.0,
    "+.5": 0.5,
    "7.": 7.0,
    "1.5E-2": 0.015,
    "NaN": math.nan,
    "-Infinity": -math.inf,
    **dict.fromkeys(
        [None, "", ".", "-", "e5", "1e", "1.2.3", "--1", "1-", "1 000", "1\n"]
    ),
    **dict.fromkeys(
        ["1,5", "(2)", "$3", "−4", "1d", "2f", "0x1p3", "inf", "nan", "١٢"]
    ),
}
DATE_CASES = {
    "2024-02-29": datetime.date(2024, 2, 29),
    **dict.fromkeys(
        [None, "2025-02-29", "2025-5-1", " 2025-05-01", "2025-05-01 00:00:00"]
    ),
}


@pytest.mark.parametrize(
    "zone, ansi", [("UTC", True), ("UTC", False), ("America/Denver", True)]
)
@pytest.mark.parametrize(
    "read, cases",
    [
        (read_instant, TIMESTAMP_CASES),
        (read_number, NUMBER_CASES),
        (read_date, DATE_CASES),
    ],
    ids=["times", "numbers", "dates"],
)
def test_parsing_is_independent_of_time_zone_and_ansi_mode(
    spark, zone, ansi, read, cases
):
    conf = {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    df = create_isolated_session(spark, conf).createDataFrame(
        pa.table({"text": list(cases)})
    )
    assert_same_rows(df.select("text", read(df, "text").alias("value")), cases.items())


def test_drops_only_rows_missing_time_user_or_amount(spark):
    untyped_row = make_feed_row(
        1, 1, 5, transaction_type=None, account_id=None, cdc_operation="DELETE"
    )
    rows = [
        untyped_row,
        untyped_row,
        make_feed_row(None, 1, 5),
        make_feed_row(2, None, 5),
        make_feed_row(3, 1, None),
    ]
    noon = datetime.datetime(2025, 5, 1, 12)
    expected = (noon, 1, None, 5.0, None, "DELETE", None, "app", may(1))
    assert collect_sorted_rows(create_clean_feed(spark, rows)) == [expected, expected]


def test_event_date_uses_utc(spark):
    feed = create_clean_feed(
        spark,
        [
            make_feed_row(1, "2025-05-01T23:30:00-03:00", 1),
            make_feed_row(2, "2025-05-01", 1),
        ],
    )
    assert collect_sorted_rows(feed.select("user_id", "event_date")) == [
        (1, may(2)),
        (2, may(1)),
    ]


def test_normalizes_feeds_with_different_column_types(spark, tmp_path):
    utc_timestamp = EXPECTED_TIMESTAMP.replace(tzinfo=datetime.UTC)
    schema_variants = [
        (utc_timestamp, pa.timestamp("us", "UTC"), 0.1, pa.float64()),
        (EXPECTED_TIMESTAMP, pa.timestamp("ms"), 0.1, pa.float32()),
        (
            int(utc_timestamp.timestamp()),
            pa.int64(),
            Decimal("0.10"),
            pa.decimal128(18, 2),
        ),
    ]
    paths = []
    for index, (time, time_type, amount, amount_type) in enumerate(schema_variants):
        types = {field.name: field.type for field in reversed(list(RAW_SCHEMA))}
        types.update(event_time=time_type, amount=amount_type, event_date=pa.string())
        row = {
            **make_feed_row(1, 1, 1),
            "event_time": time,
            "amount": amount,
            "event_date": "1999-01-01",
        }
        paths.append(
            write_table(tmp_path / f"{index}.parquet", [row], pa.schema(types))
        )
    feed = read_feed(spark, *paths)
    assert tuple(feed.columns) == FEED_COLUMNS
    result = feed.select("event_time", "amount", "event_date")
    assert collect_sorted_rows(result) == [(EXPECTED_TIMESTAMP, 0.1, may(1))] * len(
        schema_variants
    )


def test_reads_all_part_files_and_ignores_marker_files(spark, tmp_path):
    write_table(tmp_path / "part-0.parquet", [make_feed_row(1, 1, 1)])
    write_table(tmp_path / "part-1.parquet", [make_feed_row(2, 1, 1)])
    (tmp_path / "_committed_1").write_text("{}")
    assert read_feed(spark, str(tmp_path)).count() == 2


def test_error_lists_missing_columns(spark, tmp_path):
    schema = pa.schema(
        field for field in RAW_SCHEMA if field.name not in ("amount", "user_id")
    )
    with pytest.raises(MissingColumnsError, match="user_id, amount"):
        read_feed(spark, write_table(tmp_path / "feed.parquet", [], schema))


def test_rows_are_valid_or_quarantined_by_first_failed_check(spark, tmp_path):
    # The malformed values are synthetic.
    rows = [
        make_feed_row(1, 1, 5),
        make_feed_row(1, 1, 0, transaction_type="WITHDRAWAL"),
        make_feed_row(None, "soon", "x"),
        make_feed_row(None, 1, "x"),
        make_feed_row(1, 1, "NaN", transaction_type=None),
        make_feed_row(1, 1, 5, transaction_type="deposit"),
        *[make_feed_row(1, 1, -5, transaction_type="DEPOSIT")] * 2,
    ]
    valid_table = Table(spark, str(tmp_path / "valid"), "event_date")
    quarantine_table = Table(spark, str(tmp_path / "faulty"), "reason")
    counts = quarantine_feed(raw_feed(spark, rows), valid_table, quarantine_table)
    expected_failures = {
        "bad_time": 1,
        "no_user": 1,
        "bad_amount": 1,
        "bad_type": 1,
        "wrong_sign": 2,
    }
    assert counts == {"valid": 2, **expected_failures}
    assert collect_sorted_rows(valid_table.read().select("amount")) == [(0.0,), (5.0,)]
    assert (
        dict(collect_sorted_rows(quarantine_table.read().groupBy("reason").count()))
        == expected_failures
    )


def test_sequence_gaps_across_block_boundaries_and_at_int64_limits(spark):
    sequence_nums = [
        -(2**63),
        -(2**62),
        -1,
        0,
        63,
        64,
        66,
        2**22 - 1,
        2**22,
        2**44 + 1,
        2**63 - 1,
    ]
    raw_df = raw_feed(
        spark,
        [
            make_feed_row(1, 1, 1, cdc_sequence_num=n)
            for n in [*sequence_nums, None, 63]
        ],
    )
    pairs = zip(sequence_nums, sequence_nums[1:], strict=False)
    expected = [
        (low + 1, high - 1, high - low - 1) for low, high in pairs if high - low > 1
    ]
    assert collect_sorted_rows(sequence_gaps(raw_df)) == expected


def test_daily_counts_are_sorted_by_date(spark, awkward_dir):
    dates = [
        row.event_date
        for row in profile_daily_counts(spark, str(awkward_dir)).collect()
    ]
    assert dates[0] is None and dates[1:] == sorted(dates[1:])
