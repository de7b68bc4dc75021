"""A small dataset with many ties, duplicates, nulls, late-arriving rows and non-finite amounts.

All data, including the malformed strings, is synthetic.
"""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa

from tests.support import RAW_SCHEMA, write_table

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RATES_SCHEMA = pa.schema(
    {"date": pa.string(), "rate": pa.string(), "publisher": pa.string()}
)
_HISTORY_FIELDS = {"user_id": pa.int64(), "date": pa.date32(), "balance": pa.float64()}
MESSAGE_SCHEMA = pa.schema(
    {"message_id": pa.int64(), "sent_at": _TIMESTAMP_TYPE, "payload": pa.string()}
)
SCHEMAS = {
    "wallet_cdc": RAW_SCHEMA,
    "wallet_cdc_next": RAW_SCHEMA,
    "kiosk_cdc": pa.schema(
        {
            "memo": pa.string(),
            **{field.name: field.type for field in reversed(list(RAW_SCHEMA))},
            "event_time": _TIMESTAMP_TYPE,
            "amount": pa.float64(),
            "event_date": pa.string(),
        }
    ),
    "daily_rates": _RATES_SCHEMA,
    "rate_corrections": _RATES_SCHEMA,
    "stored_history": pa.schema(_HISTORY_FIELDS),
    "history_changes": pa.schema(
        {
            **_HISTORY_FIELDS,
            "change_type": pa.string(),
            "commit_version": pa.int64(),
            "committed_at": _TIMESTAMP_TYPE,
        }
    ),
    "change_messages": MESSAGE_SCHEMA,
}

# DST starts on 9 March in the test session's time zone, and no row is dated in February.
_DAYS = [
    datetime.date(2025, month, day)
    for month, days in {
        1: (29, 30),
        3: (8, 9, 10),
        4: (29, 30),
        5: (1, 2, 3, 4, 15, 16, 24, 25, 31),
    }.items()
    for day in days
]
_NEXT_DAYS = [*_DAYS[4:], *(datetime.date(2025, 6, day) for day in (1, 1, 2, 3, 3, 4))]
_TIME_SUFFIXES = [
    "",
    " 10:00:00",
    "T10:00:00.000Z",
    "T07:00:00-03:00",
    " 10:00:00.000001",
    " 00:14:59",
]
_TIME_SUFFIXES += [
    " 00:15:00",
    " 02:30:00",
    " 10:00:30",
    "T23:30:00.5-03:00",
    "T01:00:00+05:30",
]
_INVALID_TIMESTAMPS = [None, "", "soon", "2025-02-30 10:00:00", "01/05/2025"]
_INVALID_TIMESTAMPS += ["2025-05-01 25:00:00", "10:00:00"]
_AMOUNTS = ["100", "100.00", "0.1", "0.2", "99.7", "50", "0", "250.5"]
_AMOUNTS += ["1e2", "0.0001", ".5", "150000"]
_INVALID_AMOUNTS = [None, "", "1,5", "(2)", "$3", "−4", "1d", "0x10", "n/a"]
_TRANSACTION_TYPES = [
    "DEPOSIT",
    "TRANSFER_IN",
    "TRANSFER_IN",
    "WITHDRAWAL",
    "TRANSFER_OUT",
]
_EDGE_CASE_TYPES = [None, "", "withdrawal", "WITHDRAWAL ", "DEPÓSITO", "INTEREST"]
_EDGE_CASE_SOURCES = [None, "", "APP", "agência"]
_OPERATIONS = ["INSERT"] * 8 + ["UPDATE", "DELETE", " delete ", "SNAPSHOT", None]


def write(folder: Path, seed: int = 1) -> Path:
    """Write all eight input tables into ``folder``."""
    rng = random.Random(seed)
    first_batch = generate_feed_rows(rng, 700)
    tables = {
        "wallet_cdc": first_batch,
        "wallet_cdc_next": first_batch[-25:]
        + generate_feed_rows(rng, 120, _NEXT_DAYS, first_number=2**45),
        "kiosk_cdc": _generate_kiosk_rows(rng),
        "daily_rates": _generate_rate_rows(rng, 30),
        "rate_corrections": _generate_rate_rows(rng, 14),
        "stored_history": _generate_history_rows(rng),
        "history_changes": _generate_change_rows(rng),
        "change_messages": generate_message_rows(rng),
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return folder


def write_empty_tables(folder: Path) -> Path:
    """Write all eight input tables without rows."""
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", [], schema)
    return folder


def generate_feed_rows(
    rng: random.Random, count: int, days: list = _DAYS, first_number: int = -70
) -> list[dict]:
    """Generate raw CDC rows in capture order.

    The data is skewed, with about a third of the rows belonging to user 1. Users 2 to 4 get some
    non-finite amounts, and user IDs above 40 appear only in the first third of the feed.
    """

    def maybe_replace(
        default: object, alternatives: list, probability: float = 0.05
    ) -> object:
        return rng.choice(alternatives) if rng.random() < probability else default

    rows, sequence_num = [], first_number
    for i in range(count):
        sequence_num += maybe_replace(1, [0, 0, 2, 65, 2**23], 0.15)
        user_id = maybe_replace(rng.randint(2, 50 if i < count // 3 else 40), [1], 0.33)
        transaction_type = rng.choice(_TRANSACTION_TYPES)
        sign = maybe_replace(
            "-" if transaction_type in ("WITHDRAWAL", "TRANSFER_OUT") else "",
            ["-", "+"],
        )
        amount = sign + rng.choice(_AMOUNTS)
        if 2 <= user_id <= 4:
            amount = maybe_replace(amount, ["NaN", "Infinity", "-Infinity"], 0.15)
        day = maybe_replace(
            days[i * len(days) // count], days[: 1 + i * len(days) // count], 0.1
        )
        event_time = f"{day}{rng.choice(_TIME_SUFFIXES)}"
        row = {
            "event_time": maybe_replace(
                event_time, [f" {event_time} ", *_INVALID_TIMESTAMPS]
            ),
            "user_id": maybe_replace(user_id, [None], 0.02),
            "account_id": rng.choice([1, 1, 2, None]),
            "amount": maybe_replace(amount, [f" {amount} ", *_INVALID_AMOUNTS]),
            "transaction_type": maybe_replace(transaction_type, _EDGE_CASE_TYPES),
            "cdc_operation": rng.choice(_OPERATIONS),
            "cdc_sequence_num": maybe_replace(sequence_num, [None]),
            "source_system": maybe_replace(
                rng.choice(["app", "bank"]), _EDGE_CASE_SOURCES, 0.1
            ),
        }
        rows += [row] * maybe_replace(1, [2, 3])
    return rows


def generate_message_rows(rng: random.Random) -> list[dict]:
    """Generate out-of-order change messages, including redeliveries and malformed payloads."""
    rows = []
    for message_id in range(1, 300, 2):
        row_image = {
            "user_id": rng.choice([1, 2, 3, 4, 5, 6, 2**40, -1, "7", 1.5, None]),
            "date": rng.choice([*map(str, _DAYS[:7]), "2025-02-30", "2025-5-1"]),
            "balance": rng.choice([0, 7, -1.25, 100.01, 1e30, 12.5, "3", None]),
        }
        op = rng.choice(
            ["insert", "insert", "update", "update", "delete", "delete", "INSERT"]
        )
        image_key = "before" if op == "delete" else "after"
        payload = json.dumps(
            {"op": op, image_key: row_image, "note": "x"}, indent=rng.choice([None, 1])
        )
        if rng.random() < 0.1:
            payload = rng.choice(
                [None, "", payload[:-1], payload + "]", f"[{payload}]"]
            )
        sent_at = datetime.datetime(2025, 6, 1 + message_id // 100, tzinfo=datetime.UTC)
        message = {"message_id": message_id, "sent_at": sent_at, "payload": payload}
        rows += [message] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_kiosk_rows(rng: random.Random) -> list[dict]:
    end_of_day = datetime.datetime(2025, 5, 1, 23, 59, tzinfo=datetime.UTC)
    return [
        {
            **row,
            "event_time": rng.choice([end_of_day, end_of_day.replace(hour=0), None]),
            "amount": rng.choice([1.5, -2.25, math.nan, None]),
            "event_date": "1999-01-01",
        }
        for row in generate_feed_rows(rng, 30)
    ]


def _generate_rate_rows(rng: random.Random, count: int) -> list[dict]:
    dates = [*map(str, _DAYS), None, "2025-05-02 00:00:00", " 2025-05-03", "2025-04-31"]
    rates = ["0.001", "0.0010", "1.2E-3", " 0.0009 ", "0.00123457", "0", "-0.001"]
    rates += ["1%", "0,1", None]
    return [
        {"date": rng.choice(dates), "rate": rng.choice(rates)} for _ in range(count)
    ]


def _generate_history_rows(rng: random.Random) -> list[dict]:
    balances = [100.0, 100.01, 250.0, -3.0, 0.0, math.nan, math.inf]
    return [
        {"user_id": user_id, "date": day, "balance": rng.choice(balances)}
        for user_id in range(1, 9)
        for day in _DAYS[:10]
        if rng.random() < 0.6
    ]


def _generate_change_rows(rng: random.Random) -> list[dict]:
    """Generate balance history changes. The last commit deletes every row for the first date."""
    changes = [
        (
            user_id,
            day,
            version,
            rng.choice(["insert", "update", "update", "delete", "DELETE"]),
        )
        for user_id in range(1, 10)
        for day in _DAYS[:12]
        for version in (-1, 0, 1, 7, 25, 26, 40)
        if rng.random() < 0.25
    ]
    changes += [(user_id, _DAYS[0], 41, "delete") for user_id in range(1, 10)]
    rows = [
        {
            "user_id": user_id,
            "date": day,
            "balance": rng.choice([100.0, 250.0, None, math.nan]),
            "change_type": change_type,
            "commit_version": version,
            "committed_at": datetime.datetime(
                2025, 6, 1, user_id, version % 60, tzinfo=datetime.UTC
            ),
        }
        for user_id, day, version, change_type in changes
    ]
    return rows + rng.sample(rows, 20)
