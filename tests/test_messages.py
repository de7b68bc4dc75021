"""Tests for CDC message validation. The malformed payloads are synthetic."""

import datetime
import json

import pyarrow as pa

from tests.awkward_data import MESSAGE_SCHEMA
from tests.support import collect_sorted_rows
from tillbook.jobs.quarantine import decode_with_dead_letters
from tillbook.sources.tables import Table

ROW_JSON = '{"user_id": 7, "date": "2025-05-01", "balance": 1.5}'
INSERT = f'{{"op": "insert", "after": {ROW_JSON}}}'
VALID_PAYLOADS = {
    INSERT: ("insert", 1.5),
    f'\n {{"note": {{"op": [1, "x"]}}, "after": {ROW_JSON}, "op": "update"}} ': (
        "update",
        1.5,
    ),
    f'{{"op": "update", "before": "anything", "after": {ROW_JSON}}}': ("update", 1.5),
    f'{{"op": "delete", "before": {ROW_JSON}, "after": null}}': ("delete", None),
    '{"op": "delete", "before": {"date": "2025-05-01", "user_id": 7}}': (
        "delete",
        None,
    ),
    INSERT.replace('"op"', '"meta": {"k": 1, "k": 2}, "op"'): ("insert", 1.5),
    INSERT.replace('"date"', '"k": 1, "k": 2, "date"'): ("insert", 1.5),
    INSERT.replace("1.5", "-2"): ("insert", -2.0),
    INSERT.replace("1.5", "1e30"): ("insert", 1e30),
}
INVALID_PAYLOADS = [
    *(
        "",
        "null",
        "7",
        "{}",
        f"[{INSERT}]",
        INSERT[:-1],
        INSERT + "}",
        INSERT + " x",
        INSERT * 2,
    ),
    INSERT + ', "extra": 1',
    INSERT + ', {"op": "1"}]}',
    INSERT.replace('"', "'"),
    INSERT.replace('"op"', '"note": tru, "op"'),
    INSERT.replace("}}", '}, "note": nul}'),
    INSERT.replace(ROW_JSON, json.dumps(ROW_JSON)),
    INSERT.replace("insert", "INSERT"),
    INSERT.replace("insert", "delete"),
    *(
        INSERT.replace("7", user_id)
        for user_id in ('"7"', "7.5", "null", "true", str(2**63))
    ),
    *(
        INSERT.replace("2025-05-01", date)
        for date in ("2025-02-30", "2025-5-1", "2025-05-01T00")
    ),
    *(
        INSERT.replace("1.5", balance)
        for balance in ('"1.5"', "null", "true", "NaN", "[1]")
    ),
]


def create_messages_df(spark, payloads):
    sent_at = datetime.datetime(2025, 6, 1, tzinfo=datetime.UTC)
    rows = [
        {"message_id": message_id, "sent_at": sent_at, "payload": payload}
        for message_id, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, MESSAGE_SCHEMA))


def test_dead_letter_table_contains_only_deduplicated_invalid_messages(spark, tmp_path):
    messages = create_messages_df(spark, [INSERT, None, INSERT[:-1]])
    dead_letters = Table(spark, str(tmp_path / "dead-letters"), "sent_on")
    result = decode_with_dead_letters(messages.union(messages), dead_letters)
    statuses = collect_sorted_rows(result.select("message_id", "status"))
    assert statuses == [(0, "ok"), (1, "empty"), (2, "invalid")]
    assert collect_sorted_rows(dead_letters.read().select("message_id", "payload")) == [
        (2, INSERT[:-1])
    ]
