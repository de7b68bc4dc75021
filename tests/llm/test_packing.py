import math
import os
import random
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    documents,
    get_texts_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillbook.llm import packing
from tillbook.llm.bm25 import _compute_scores, _Search, _Shard, _ScoringParams
from tillbook.llm.packing import PackingSettings, assemble_sequences, pack_by_retrieval
from tillbook.llm.queries import TOKENIZER_FILE, retrieval_packing
from tillbook.llm.token_ids import TokenEncoder
from tillbook.llm.words import Words


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(rows, name=TOKENIZER_FILE):
    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    texts = get_texts_by_id(rows)
    return {
        doc_id: encode(texts[doc_id], add_special_tokens=False).ids + [1]
        for doc_id in texts
    }


def verify_and_get_sequence_lengths(chunks, token_ids):
    """Verify that chunks cover all documents and sequences without gaps or overlaps.

    Return the length of each sequence, keyed by sequence ID.
    """
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == doc_lengths[chunk.doc_id] and chunk.doc_tokens == len(
            token_ids[chunk.doc_id]
        )
        doc_lengths[chunk.doc_id] += chunk.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    return sequence_lengths


def expected_bytes(chunk, token_ids):
    return np.array(
        token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
    ).tobytes()


@pytest.fixture
def shard_counts(monkeypatch):
    """Record the shard count of each index used for packing during a test."""
    counts, original_lay_out = [], packing._lay_out

    def lay_out_spy(index, settings):
        counts.append(index._shards.count())
        return original_lay_out(index, settings)

    monkeypatch.setattr(packing, "_lay_out", lay_out_spy)
    return counts


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once_for_edge_cases(spark, name, shard_counts):
    rows = [(i, generate_text(i // 40, 30)) for i in range(120)]
    rows += [
        (200, None),
        (201, ""),
        (202, " \t\n"),
        (203, generate_text("long", 30_000, "bb")),
        (
            204,
            "It's e\u0301 \u0301x ΣΑΣ 12.5\u00a0漢字\x1c\x85 a<|endoftext|>b <|ENDOFTEXT|> 🙂\r\n",
        ),
        (205, "twice"),
        (205, "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    token_ids = reference_token_ids(rows, name)
    settings = PackingSettings(window=64, shard_bytes=30_000)
    chunks = pack_by_retrieval(docs_df, get_tokenizer_path(name), settings).collect()
    assert all(chunk.token_ids == expected_bytes(chunk, token_ids) for chunk in chunks)
    lengths = verify_and_get_sequence_lengths(chunks, token_ids)
    assert max(lengths.values()) == 64 and shard_counts[0] >= 4
    assert sum(length < 64 for length in lengths.values()) <= 1


def test_encoder_fast_paths_match_reference_tokenizer():
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    characters = [
        *map(chr, range(0x180)),
        *"aeinst .,'" * 30,
        "\u0301",
        "\u030c",
        "Σ",
        "\u2003",
    ]
    encoder = TokenEncoder(tokenizer.to_str())
    for _ in range(2):
        texts = pa.array(["".join(rng.choices(characters, k=200)) for _ in range(500)])
        token_ids, offsets = encoder.encode(texts, Words.between_spaces(texts))
        expected = tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)
        assert [tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_counts_match_encoded_lengths(name):
    texts = [
        "",
        generate_text("counted", 200, "bb"),
        " \t\n",
        "It's 12.5, WORD! a<|endoftext|>b 漢字",
        "",
    ]
    encoder = TokenEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    column = pa.array(texts)
    counts = encoder.count(column, Words.between_spaces(column)) + 1
    assert counts.tolist() == list(
        map(len, reference_token_ids(enumerate(texts), name).values())
    )


def test_encoder_matches_reference_for_mixed_case_and_trailing_punctuation():
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    stems = [
        "",
        "Word",
        "WORD",
        "it's",
        "<|endoftext",
        *(f"a{chr(code)}" for code in range(0x180)),
    ]
    suffixes = [
        "".join(rng.choices(string.punctuation, k=size % 5)) for size in range(100)
    ]
    texts = pa.array(
        [" ".join(stem + suffix for suffix in [*suffixes, "|>"]) for stem in stems]
    )
    token_ids, _ = TokenEncoder(tokenizer.to_str()).encode(
        texts, Words.between_spaces(texts)
    )
    expected = tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)
    assert token_ids.tolist() == [
        token_id for encoding in expected for token_id in encoding.ids
    ]


def test_packs_seed_with_top_unused_bm25_neighbours(spark):
    topics = ["cat dog horse cow", "red green blue pink", "north south east west"]
    texts = {i: " ".join((topics[i % 3].split() * 3)[i // 3 :][:7]) for i in range(12)}
    docs_df = documents(spark, texts.items())
    chunks_df = pack_by_retrieval(
        docs_df, get_tokenizer_path(), PackingSettings(window=32)
    )

    def compute_bm25(seed_id, candidate_id):
        idf = math.log(1 + (12 - 4 + 0.5) / 4.5)
        counts = Counter(texts[candidate_id].split())
        terms = set(texts[seed_id].split())
        return sum(idf * counts[term] * 2.2 / (counts[term] + 1.2) for term in terms)

    doc_ids_by_sequence = defaultdict(list)
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        doc_ids_by_sequence[chunk.sequence_id].append(chunk.doc_id)
        score = pytest.approx(
            compute_bm25(doc_ids_by_sequence[chunk.sequence_id][0], chunk.doc_id)
        )
        assert chunk.relevance == (score if chunk.offset else None)
    assert list(map(sorted, doc_ids_by_sequence.values())) == [
        [0, 3, 6, 9],
        [1, 4, 7, 10],
        [2, 5, 8, 11],
    ]

    token_ids = reference_token_ids(texts.items())
    for sequence in assemble_sequences(chunks_df).collect():
        assert (
            sequence.doc_ids == doc_ids_by_sequence[sequence.sequence_id]
            and sequence.length == 32
        )
        expected_tokens = [
            token for doc_id in sequence.doc_ids for token in token_ids[doc_id]
        ]
        assert np.frombuffer(sequence.token_ids, "<u4").tolist() == expected_tokens


def test_neighbours_match_brute_force_over_all_seed_terms(spark):
    texts = {doc_id: generate_text(doc_id, 40 + doc_id % 50) for doc_id in range(120)}
    term_counts = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freq = Counter(term for counts in term_counts.values() for term in counts)
    avg_doc_length = sum(counts.total() for counts in term_counts.values()) / len(
        term_counts
    )

    def compute_bm25(seed_id, candidate_id):
        counts = term_counts[candidate_id]
        length_norm = 1.2 * (
            0.25 + 0.75 * term_counts[candidate_id].total() / avg_doc_length
        )
        odds = {
            term: (120 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            for term in term_counts[seed_id]
        }
        saturated_tf = {
            term: 2.2 * counts[term] / (counts[term] + length_norm) for term in odds
        }
        return sum(math.log1p(odds[term]) * saturated_tf[term] for term in odds)

    settings = PackingSettings(window=1_000, frequency_bits=24)
    chunks_df = pack_by_retrieval(
        documents(spark, texts.items()), get_tokenizer_path(), settings
    )
    unused_ids = set(texts)
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        if chunk.offset == 0:
            seed_id = chunk.doc_id
        else:
            best_score = pytest.approx(
                max(compute_bm25(seed_id, candidate_id) for candidate_id in unused_ids),
                rel=1e-5,
            )
            assert (
                chunk.relevance == best_score
                and compute_bm25(seed_id, chunk.doc_id) == best_score
            )
        unused_ids.discard(chunk.doc_id)
    assert not unused_ids


def assert_matches_exhaustive_search(spark, texts, settings):
    term_counts = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freq = Counter(term for counts in term_counts.values() for term in counts)
    idf = {
        term: math.log1p((len(term_counts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    avg_doc_length = sum(counts.total() for counts in term_counts.values()) / len(
        term_counts
    )

    def compute_bm25(seed_id, candidate_id):
        counts = term_counts[candidate_id]
        length_norm = 1.2 * (
            0.25 + 0.75 * term_counts[candidate_id].total() / avg_doc_length
        )
        return sum(
            idf[term] * 2.2 * counts[term] / (counts[term] + length_norm)
            for term in term_counts[seed_id]
        )

    chunks = pack_by_retrieval(
        documents(spark, texts.items()), get_tokenizer_path(), settings
    )
    chunks = sorted(
        chunks.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    unused_ids = set(texts)
    for chunk in chunks:
        if chunk.offset == 0:
            seed_id = chunk.doc_id
        else:
            assert chunk.relevance == pytest.approx(
                compute_bm25(seed_id, chunk.doc_id), rel=1e-5
            )
            assert all(
                compute_bm25(seed_id, candidate_id) <= chunk.relevance * (1 + 1e-5)
                for candidate_id in unused_ids
            )
        unused_ids.discard(chunk.doc_id)
    lengths = verify_and_get_sequence_lengths(
        chunks, reference_token_ids(texts.items())
    )
    assert all(
        lengths[sequence_id] == settings.window
        for sequence_id in range(len(lengths) - 1)
    )


def test_retrieves_top_neighbours_across_all_shards(spark):
    texts = {doc_id: generate_text(doc_id, 40 + doc_id % 50) for doc_id in range(120)}
    settings = PackingSettings(window=1_000, shard_bytes=3_000, frequency_bits=24)
    assert_matches_exhaustive_search(spark, texts, settings)


def test_repeats_search_when_seed_candidates_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr("tillbook.llm.bm25._COLLECTED_TASKS", 2)
    texts = {
        doc_id: generate_text(doc_id % 20, 25 + doc_id % 20) for doc_id in range(30)
    }
    texts |= dict.fromkeys(range(30, 60), "ka lo") | dict.fromkeys(range(60, 70), "")
    settings = PackingSettings(
        window=200, shard_bytes=500, frequency_bits=24, seeds_at_once=8
    )
    assert_matches_exhaustive_search(spark, texts, settings)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_packs_empty_tables_and_empty_documents(spark, rows):
    chunks = pack_by_retrieval(documents(spark, rows), get_tokenizer_path()).collect()
    assert sum(
        verify_and_get_sequence_lengths(chunks, reference_token_ids(rows)).values()
    ) == len(rows)


def test_query_checksums_token_ids_and_minimizes_padding(spark, data_root):
    folder = data_root / "sf0.001"
    docs_table = pq.read_table(folder / "documents.parquet", columns=["doc_id", "text"])
    token_ids = reference_token_ids(collect_sorted_rows(docs_table))
    chunks = retrieval_packing(spark, str(folder)).collect()
    assert all(
        chunk.ids_crc32 == zlib.crc32(expected_bytes(chunk, token_ids))
        for chunk in chunks
    )
    assert set(
        sorted(verify_and_get_sequence_lengths(chunks, token_ids).values())[1:]
    ) == {2048}


def test_packing_is_independent_of_shard_size(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id % 90, 40 + doc_id % 30))
            for doc_id in range(120)
        ],
    )

    def collect_chunks(docs_df, **overrides):
        settings = PackingSettings(window=500, **overrides)
        return sorted(
            pack_by_retrieval(docs_df, get_tokenizer_path(), settings).collect()
        )

    assert collect_chunks(docs_df, shard_bytes=2_000) == collect_chunks(
        docs_df.coalesce(1)
    )


def test_scoring_memory_stays_bounded_with_many_long_seeds():
    ids = np.arange(8)
    terms = np.arange(8_000, dtype=np.uint64)
    ones = np.ones(8_000, np.uint8)
    shard = _Shard(ids, np.full(8, 1_000), terms, ones, np.arange(8_000) % 8, ones)
    scoring_params = _ScoringParams(
        1.2, 0.75, mean_words=1_000, unit=1.0, candidate_bits=4
    )

    def measure_peak_bytes(num_seeds):
        term_indices = np.tile(terms.astype(np.int32), num_seeds)
        search = _Search(
            terms,
            ones,
            term_indices,
            np.arange(num_seeds + 1) * 8_000,
            ids,
            scoring_params,
        )
        tracemalloc.start()
        try:
            assert np.array_equal(
                _compute_scores(shard, ids, search), np.full((num_seeds, 8), 1_000)
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(400) < 1.2 * measure_peak_bytes(100)
