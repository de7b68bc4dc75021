import hashlib
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    get_texts_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillbook.llm.queries import suffix_array_dedup
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.suffix_array import permuted_lcp_array, suffix_array


def brute_force_remove_repeats(rows, window):
    seen, results = set(), {}
    for doc_id, text in get_texts_by_id(rows).items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(
                b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
            ),
        )
    return results


def run_remove_repeats(docs_df, window, **options):
    rows = remove_repeats(docs_df, window, **options).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.one_of(
        st.binary(), st.lists(st.sampled_from([0, 1, 255]), max_size=300).map(bytes)
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_offsets = suffix_array(data)
    assert suffix_offsets.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_offsets)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        permuted_lcp_array(data, suffix_offsets)[suffix_offsets].tolist()
        == expected_lcp
    )


def test_suffix_array_sorts_multi_block_text():
    text = generate_text("blocks", 30_000).encode()
    suffix_offsets = suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_offsets.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + 80]
    )


def test_edge_cases_match_brute_force(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 40_000, "bb")
    rows = [
        (5, f"{generate_text(1, 30)} {passage} {generate_text(2, 30)}"),
        (-3, passage),
        (6, passage[:99]),
        (7, passage[:100]),
        (8, passage[:60]),
        (9, passage[60:]),
        (10, None),
        (11, ""),
        (12, "a" * 5_000),
        (13, "ab" * 51),
        (14, f"{long_text} {long_text[60_000:70_000]}"),
        (15, generate_text(3, 50, "cc") * 2),
        (15, generate_text(3, 50, "cc") * 2),
        (16, "lesser"),
        (16, "the greater text"),
        (None, generate_text(4, 50)),
        (2**62, generate_text(4, 50)),
    ]
    assert run_remove_repeats(
        with_conflicting_columns(documents(spark, rows)), 100
    ) == brute_force_remove_repeats(rows, 100)


@pytest.mark.parametrize("window", [1, 24])
def test_salting_hot_passages_across_small_shards_matches_brute_force(spark, window):
    rows = [
        (
            i,
            f"{generate_text(i % 70, 3)} one very common line {generate_text(i % 9, 2)}",
        )
        for i in range(240)
    ]
    rows += [(1_000 + i, generate_text("copy", 12)) for i in range(120)]
    assert run_remove_repeats(
        documents(spark, rows), window, shard_bytes=1_500
    ) == brute_force_remove_repeats(rows, window)


def test_whole_characters_expands_spans_to_utf8_boundaries(spark):
    # The two texts share the last byte before the passage and the first one after it.
    docs_df = documents(spark, [(1, "xé shared ä1"), (2, "yĩ shared ö2")])
    assert run_remove_repeats(docs_df, 8)[2][2] == b"y\xc4\xb62"
    assert run_remove_repeats(docs_df, 8, whole_characters=True)[2][2] == b"y2"


def test_empty_input_returns_empty_result(spark):
    assert run_remove_repeats(documents(spark, []), 100) == {}


def test_suffix_array_dedup_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = collect_sorted_rows(
        pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
    )
    assert collect_sorted_rows(suffix_array_dedup(spark, str(data_dir))) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in brute_force_remove_repeats(
            rows, 100
        ).items()
    ]
