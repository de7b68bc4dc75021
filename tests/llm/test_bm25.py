"""Test that the BM25 index prunes packed documents and that results are independent of sharding."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.samples import SYLLABLES, documents, generate_text
from tillbook.llm import bm25
from tillbook.llm.packing import PackingSettings, pack_by_retrieval
from tillbook.llm.queries import TOKENIZER_FILE
from tillbook.sources.files import Folder

LANGUAGES = list(SYLLABLES)


def generate_multilingual_texts(count):
    """Generate synthetic texts, assigning languages round-robin."""
    return {
        doc_id: generate_text(doc_id, 60 + doc_id % 50, LANGUAGES[doc_id % 3])
        for doc_id in range(count)
    }


def word_counts(texts, words):
    return np.diff(words.offsets)


def build_index(spark, texts, shard_bytes):
    return bm25.Bm25Index(
        documents(spark, texts.items()), word_counts, shard_bytes, 1.2, 0.75, 20
    )


def get_stored_doc_ids(index):
    batches = index._shards.select("postings").toArrow().to_batches()
    return sorted(
        doc_id
        for doc_ids, *_ in bm25._deserialize_arrays(batches)
        for doc_id in doc_ids.tolist()
    )


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_packing_prunes_packed_documents_from_later_searches(spark, monkeypatch):
    doc_counts = []
    original_search = bm25.Bm25Index.search

    def search_spy(index, *args):
        doc_counts.append(len(get_stored_doc_ids(index)))
        return original_search(index, *args)

    monkeypatch.setattr(bm25.Bm25Index, "search", search_spy)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    settings = PackingSettings(window=400, shard_bytes=4_000, seeds_at_once=16)
    pack_by_retrieval(
        documents(spark, generate_multilingual_texts(60).items()),
        tokenizer_path,
        settings,
    )
    assert (
        doc_counts[0] == 60
        and doc_counts[-1] < 20
        and doc_counts == sorted(doc_counts, reverse=True)
    )


def test_pruning_preserves_search_results_and_deletes_stale_files(spark):
    texts = (
        generate_multilingual_texts(90)
        | dict.fromkeys(range(90, 100), "ka lo")
        | {100: "", 104: ""}
    )
    full_index = build_index(spark, texts, 1 << 20)
    pruned_index = build_index(spark, texts, 6_000)
    shard_files = []
    for step in (1, 2, 4):
        remaining = np.arange(0, len(texts), step)
        pruned_index.keep_only(remaining)
        shard_files.append(pruned_index._shards.inputFiles()[0])
        assert (
            get_stored_doc_ids(pruned_index) == full_index.doc_ids[remaining].tolist()
        )
        actual, expected = (
            index.search(remaining, remaining[1:], 30)
            for index in (pruned_index, full_index)
        )
        assert all(map(np.array_equal, actual, expected))
    assert [Folder(spark, file).has() for file in shard_files] == [False, False, True]


def test_resharding_preserves_postings_and_clusters_by_language():
    texts = generate_multilingual_texts(900)
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    rows = (
        bm25._index_shard(part, word_counts, 44)
        for part in bm25._split_into_shards([batch], 30_000)
    )
    shards = list(map(bm25._Shard._make, bm25._deserialize_arrays(rows)))

    def get_postings(shards):
        shard_columns = (
            (
                shard.doc_ids[shard.documents],
                np.repeat(shard.terms, shard.list_lengths),
                shard.counts,
            )
            for shard in shards
        )
        return sorted(
            row
            for columns in shard_columns
            for row in zip(*(column.tolist() for column in columns))
        )

    doc_ids, terms, _ = zip(*get_postings(shards))
    clusters = bm25.Kinds.fit(
        np.array(terms, np.uint64), np.searchsorted(doc_ids, np.arange(901))
    )
    retained_ids = np.arange(0, 900, 2)
    small_shards, large_shards = (
        list(bm25.reshard_by_cluster(shards, retained_ids, clusters, size))
        for size in (20_000, 1 << 20)
    )
    expected = [row for row in get_postings(shards) if row[0] % 2 == 0]
    assert (
        get_postings(small_shards) == expected
        and get_postings(large_shards) == expected
        and len(large_shards) == 1
    )
    assert max(shard.size() for shard in small_shards) <= 20_000
    assert (
        sum(
            len(shard.doc_ids)
            for shard in small_shards
            if len(set(shard.doc_ids % 3)) == 1
        )
        > 380
    )


def test_search_does_not_materialize_full_score_matrix():
    rng = np.random.default_rng(0)
    ids = np.arange(4_000)
    terms = np.arange(400, dtype=np.uint64)
    term_probs = np.linspace(0.4, 0.01, len(terms))
    doc_term_mask, query_term_mask = (
        rng.random((num_rows, len(terms))) < term_probs
        for num_rows in (len(ids), 1_024)
    )
    ones = np.ones(doc_term_mask.sum(), np.uint8)
    idf = rng.integers(1, 99, len(terms)).astype(float)
    shard = bm25._Shard(
        ids,
        np.full(len(ids), 80),
        terms,
        doc_term_mask.sum(0),
        doc_term_mask.T.nonzero()[1],
        ones,
    )
    scoring_params = bm25._ScoringParams(
        1.2, 0.75, mean_words=80, unit=1.0, candidate_bits=12
    )
    queries = query_term_mask.nonzero()[1], np.cumsum([0, *query_term_mask.sum(1)])
    search = bm25._Search(terms, idf, *queries, ids, scoring_params)

    top_keys, peak_bytes = measure_peak_memory(
        bm25._find_top_k_keys, [shard], search, 20
    )
    all_keys = ((query_term_mask * idf) @ doc_term_mask.T).astype(np.int64) << 12 | ids[
        ::-1
    ]
    assert np.array_equal(np.sort(top_keys), np.sort(all_keys)[:, -20:])
    assert peak_bytes < all_keys.nbytes


def test_indexing_memory_grows_sublinearly_with_shard_size():
    text = generate_text("long", 5_000)
    term_counts = Counter(text.split())

    def measure_peak_bytes(shard_bytes):
        num_docs = shard_bytes // len(text)
        batch = pa.record_batch(
            {"doc_id": np.arange(num_docs), "text": [text] * num_docs}
        )
        row, peak_bytes = measure_peak_memory(bm25._index_shard, batch, word_counts, 34)
        shard = bm25._Shard._make(*bm25._deserialize_arrays([row]))
        assert shard.doc_ids.tolist() == list(range(num_docs))
        assert np.bincount(shard.documents, shard.counts).tolist() == [5_000] * num_docs
        assert row["frequencies"].flatten().field("documents").to_pylist() == [
            num_docs
        ] * len(term_counts)
        return peak_bytes

    assert measure_peak_bytes(8 << 20) < 2 * measure_peak_bytes(2 << 20)
