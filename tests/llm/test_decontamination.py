import random
import re

import pyarrow as pa
import pytest

from tests.llm.samples import (
    documents,
    get_texts_by_id,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    query_files,
    collect_sorted_rows,
    create_isolated_session,
)
from tillbook.llm import phrase_index
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from tillbook.llm.phrase_index import PhraseIndex
from tillbook.llm.queries import benchmark_contamination


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, item_id=pa.int64(), text=pa.string())
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window=10):
    for doc_id, text in get_texts_by_id(rows).items():
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_words in (
            (key, split_words(text)) for key, text in items if split_words(text)
        ):
            size = min(len(item_words), window)
            ngrams = {
                tuple(item_words[i : i + size])
                for i in range(len(item_words) - size + 1)
            }
            for start in range(len(words)):
                if tuple(words[start : start + size]) in ngrams:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [phrase_index.BROADCAST_BYTES, 0])
def test_edge_cases_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(phrase_index, "BROADCAST_BYTES", broadcast_bytes)
    spark = create_isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    item_words = generate_text("item", 25).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:17])),
        (9, "Élan vital"),
        (3, "solo"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "nameless item"),
        (6, "la " * 12),
        (6, "la " * 12),
    ]
    rows = [
        (1, f"{generate_text(1, 60_000)} {', '.join(item_words).upper()}."),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:19])),
        (4, " ".join(item_words[:6] + ["x"] + item_words[7:16])),
        (5, "élan vital, ÉLAN_VITAL solos"),
        (6, "solo"),
        (6, "solo"),
        (7, "la " * 9 + "x " + "la " * 30),
        (8, "a nameless item"),
        (9, None),
        (10, ""),
        (None, "solo"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = find_contamination(docs_df, create_benchmark_df(spark, items))
    assert collect_sorted_rows(result_df) == list(
        brute_force_contamination(rows, items)
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_small_vocabulary_with_many_candidates_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("ab", k=60))) for i in range(80)]
    items = [(i, " ".join(rng.choices("ab", k=12))) for i in range(5)]
    result_df = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_contamination(rows, items)
    )


def test_proximity_search_finds_lightly_edited_phrases(spark, tmp_path):
    texts = [
        "a b rare c d",
        "a x b rare c d",
        "b a rare d c",
        "a b rare x x c d",
        "a b c d " * 2,
    ]
    index = PhraseIndex.build(
        documents(spark, enumerate(texts)), str(tmp_path / "index")
    )
    phrases_df = spark.sql(
        "SELECT 7 AS phrase_id, array('a', 'b', 'rare', 'c', 'd') AS terms"
    )
    assert collect_sorted_rows(index.search(phrases_df)) == [(7, 0, 0, 4, 0)]
    assert collect_sorted_rows(index.search(phrases_df, 1)) == [
        (7, 0, 0, 4, 0),
        (7, 1, 0, 5, 1),
        (7, 2, 0, 4, 1),
    ]


def test_index_lowercases_only_ascii_and_avoids_translate_on_full_text(
    spark, monkeypatch
):
    monkeypatch.setattr(phrase_index, "materialize", lambda df, label: df)
    characters = [*map(chr, range(0x250)), "Σ", "\u212a", "\uffff", "🙂", "\U0010ffff"]
    rows = [(doc_id, f"Ab{char}Iz {char}") for doc_id, char in enumerate(characters)]
    postings_df = PhraseIndex.build(documents(spark, rows)).postings
    expected = [
        (doc_id, *occurrence)
        for doc_id, text in rows
        for occurrence in enumerate(split_words(text))
    ]
    assert [
        (doc_id, pos, term.encode())
        for doc_id, pos, term in collect_sorted_rows(postings_df)
    ] == expected
    assert "regexp_extract_all(translate" not in get_executed_plan(postings_df)


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result_df) == [(1, 2, 0, [], [])]


def test_query_matches_reference_sql(spark, data_root):
    folder = data_root / "sf0.01"
    expected = query_files(folder, BENCHMARK_CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, str(folder)), expected)
