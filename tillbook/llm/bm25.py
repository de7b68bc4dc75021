"""Exact BM25 search over a whole corpus, using its own documents as queries.

The inverted index is sharded. Each batch of queries runs against every shard, and the per-shard
top-k results are merged. Weights are quantized to integer multiples of a small unit, so their sums
are exact in any order, and neither scores nor ties depend on shard boundaries. Documents that are
no longer needed can be pruned from the index, which speeds up later searches and changes no score.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from tillbook.llm import arrays
from tillbook.llm.execution import map_batches, store
from tillbook.llm.postings import (
    BYTES_PER_POSTING,
    MIN_TEXT_BYTES,
    Kinds,
    merge_shards,
    reshard_by_cluster,
)
from tillbook.llm.postings import Shard as _Shard
from tillbook.llm.words import Words
from tillbook.sources.files import Folder
from tillbook.sources.scratch import new_path

# Splitting, counting and encoding a text use about ten times its size in memory.
TEXT_BATCH_BYTES = 2 << 20

_SHARDS_SCHEMA = (
    "postings binary, documents array<struct<doc_id:long,tokens:long,words:long,terms:long>>, "
    "frequencies array<struct<term:int,documents:int>>"
)
_POSTINGS_SCHEMA = "postings binary"
_SHARDS_PER_FILE = 2
_RETAINED_FRACTION = 3 / 4
_FIT_SAMPLE_SIZE = 1024
# Terms shared by more than this fraction of query-document pairs are faster to score by matmul.
_COMMON_TERM_FRACTION = 1 / 120
# Building a term's row for the matmul costs as much as multiplying it for this many queries.
_SETUP_COST_IN_QUERIES = 24
_BLOCK_SIZE = 8
_RANK_BATCH_SIZE = 16
_ADD_BATCH_SIZE = 1 << 17
# BLAS never releases the memory allocated for its widest matrix product.
_MATMUL_BATCH_SIZE = 1 << 10
_CANDIDATE_BATCH_SIZE = 1 << 13
_SCORE_BATCH_SIZE = 1 << 20
_TERM_BATCH_SIZE = 1 << 19
_COLLECTED_TASKS = 8


@dataclass(frozen=True)
class _ScoringParams:
    """BM25 parameters and sort key layout: quantized score in high bits, candidate in low bits."""

    saturation: float
    length_weight: float
    mean_words: float
    unit: float
    candidate_bits: int


@dataclass(frozen=True)
class _Search:
    """A batch of queries and the sorted candidates to score them against.

    The terms of query ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``. Queries in the
    same cluster are contiguous, and ``kind_starts`` holds the boundaries between clusters.
    """

    vocabulary: np.ndarray
    rarity: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    candidates: np.ndarray
    weighting: _ScoringParams
    kind_starts: tuple[int, ...] = ()

    def groups(self, max_size: int) -> Iterator[slice]:
        """Split each cluster's queries into evenly sized groups of at most ``max_size``."""
        for start, stop in pairwise([0, *self.kind_starts, len(self.offsets) - 1]):
            num_groups = math.ceil((stop - start) / max_size)
            bounds = start + np.arange(num_groups + 1) * (stop - start) // num_groups
            yield from starmap(slice, pairwise(bounds.tolist()))

    def only(self, group: slice) -> "_Search":
        """Return this search restricted to one of its :meth:`groups`."""
        return replace(
            self, offsets=self.offsets[group.start : group.stop + 1], kind_starts=()
        )


class _PostingLists:
    """One posting list per query term. Each posting is a score column and a quantized weight.

    Lists are padded to whole blocks with zero weights, because blocks are much faster to copy.
    """

    def __init__(self, lengths: np.ndarray, width: int):
        self.lengths = lengths
        self._blocks = -(-lengths // _BLOCK_SIZE)
        self._starts = arrays.lengths_to_offsets(self._blocks)
        # Additions to the same column run serially, so spread the padding across columns.
        padding_columns = (np.arange(_BLOCK_SIZE) % width).astype(
            np.min_scalar_type(width)
        )
        self._columns = np.tile(padding_columns, (self._starts[-1], 1))
        self._weights = np.zeros(self._columns.shape)

    def fill(self, codes: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> None:
        """Populate the posting lists for ``codes`` from concatenated columns and weights."""
        indices = arrays.concat_ranges(
            self._starts.take(codes) * _BLOCK_SIZE, self.lengths.take(codes)
        )
        self._columns.ravel()[indices], self._weights.ravel()[indices] = (
            columns,
            weights,
        )

    def add_to(self, rows: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> None:
        """Scatter-add the posting lists for ``codes[offsets[i]:offsets[i + 1]]`` into row ``i``."""
        starts = self._starts.take(codes)
        block_counts = self._blocks.take(codes)
        sizes = arrays.reduce_rows(block_counts, offsets) * _BLOCK_SIZE
        for chunk in arrays.split_by_size(sizes, _ADD_BATCH_SIZE):
            code_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            block_indices = arrays.concat_ranges(
                starts[code_slice], block_counts[code_slice]
            )
            columns = self._columns.take(block_indices, axis=0).ravel().astype(np.intp)
            weights = self._weights.take(block_indices, axis=0).ravel()
            bounds = pairwise(arrays.lengths_to_offsets(sizes[chunk]).tolist())
            for row, (start, stop) in zip(rows[chunk], bounds):
                np.add.at(row, columns[start:stop], weights[start:stop])


class Bm25Index:
    """A BM25 index over ``texts``. Documents are addressed by index into the sorted ``doc_ids``.

    ``tokens`` holds each document's ``count_tokens(texts, words)`` result, computed while indexing.
    """

    def __init__(
        self,
        texts: DataFrame,
        count_tokens: Callable[[pa.Array, Words], np.ndarray],
        shard_bytes: int,
        saturation: float,
        length_weight: float,
        frequency_bits: int,
    ):
        self._context = texts.sparkSession.sparkContext
        self._bucket_shift = 64 - frequency_bits
        build_shard = partial(
            _index_shard, count_tokens=count_tokens, bucket_shift=self._bucket_shift
        )
        shards = map_batches(
            texts,
            lambda batches: map(build_shard, _split_into_shards(batches, shard_bytes)),
            _SHARDS_SCHEMA,
        )
        self._shards = store(shards, "bm25")
        doc_stats = self._shards.select(inline("documents")).toArrow().sort_by("doc_id")
        self.doc_ids, self.tokens, word_counts, term_counts = (
            column.to_numpy() for column in doc_stats.columns
        )
        self._rarity = _rarity(self._shards, len(doc_stats), frequency_bits)
        self._shard_bytes = shard_bytes
        self._entries = term_counts + 1
        self._rewrite_at = self._if_several_shards(self._entries.sum())
        self._copy = ExitStack()

        candidate_bits = len(doc_stats).bit_length()
        max_score = (
            term_counts.max(initial=1) * float(self._rarity.max()) * (saturation + 1)
        )
        unit = 2.0 ** (math.ceil(math.log2(max_score)) - min(52, 62 - candidate_bits))
        mean_words = word_counts.mean() if word_counts.any() else 1.0
        self._weighting = _ScoringParams(
            saturation, length_weight, mean_words, unit, candidate_bits
        )

    def search(
        self, seeds: np.ndarray, candidates: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``depth`` candidates and their scores, one row per seed, best first.

        ``seeds`` and ``candidates`` are sorted document indices. Each seed's distinct terms form
        its query. Every candidate is scored, and ties go to the smaller id.
        """
        queries, order = self._queries(seeds, candidates)
        search = self._context.broadcast(queries)
        try:
            results_df = self._map_postings(
                partial(_search_shards, search=search, depth=depth)
            )
            if self._context.defaultParallelism > _COLLECTED_TASKS:
                merge = partial(_merge_search_results, depth=depth)
                results_df = map_batches(
                    results_df.repartition(_COLLECTED_TASKS), merge, "found binary"
                )
            batches = results_df.toArrow().to_batches()
        finally:
            search.destroy()
        top_keys = _merge_top_k(
            (keys for (keys,) in _deserialize_arrays(batches)), depth
        )
        keys = np.sort(top_keys)[order.argsort(), ::-1]
        quantized_scores, reverse_indices = np.divmod(
            keys, 1 << self._weighting.candidate_bits
        )
        return (
            candidates[::-1][reverse_indices],
            quantized_scores * self._weighting.unit,
        )

    def keep_only(self, doc_indices: np.ndarray) -> None:
        """Declare that later searches only use seeds and candidates from ``doc_indices``.

        Every search scans the whole stored index, so a multi-shard index is compacted on the first
        call and whenever a quarter of it is no longer needed. Compaction clusters similar documents
        together, and each compacted copy replaces the previous one.
        """
        num_entries = self._entries[doc_indices].sum()
        spark = self._shards.sparkSession
        if num_entries > self._rewrite_at:
            return
        previous_copy, self._copy = self._copy, ExitStack()
        folder = Folder(spark, new_path(spark, "bm25"))
        path = self._copy.enter_context(folder.new_subfolder("postings"))
        retained_ids = self._context.broadcast(self.doc_ids[doc_indices])
        try:
            compact = partial(
                _compact_shards,
                doc_ids=retained_ids,
                kinds=self._kinds,
                limit=self._shard_bytes,
            )
            writer = self._map_postings(compact, _POSTINGS_SCHEMA).write
            writer = writer.options(
                maxRecordsPerFile=_SHARDS_PER_FILE, compression="none"
            )
            writer.parquet(path, mode="append")
        finally:
            retained_ids.destroy()
        self._shards = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)
        self._rewrite_at = _RETAINED_FRACTION * self._if_several_shards(num_entries)
        previous_copy.close()

    @cached_property
    def _kinds(self) -> Kinds:
        step = math.ceil(len(self.doc_ids) / _FIT_SAMPLE_SIZE)
        sample = self._shard_of(self.doc_ids[::step])
        codes, offsets = sample.term_codes(sample.doc_ids.argsort())
        return Kinds.fit(sample.terms.take(codes), offsets)

    def _queries(
        self, seeds: np.ndarray, candidates: np.ndarray
    ) -> tuple[_Search, np.ndarray]:
        """Return the search with queries sorted by cluster, and each query's index in ``seeds``."""
        seed_shard = self._shard_of(self.doc_ids[seeds])
        cluster_ids = self._kinds.of(seed_shard)
        order = np.lexsort((seed_shard.words, cluster_ids))
        search = _Search(
            seed_shard.terms,
            self._rarity[seed_shard.terms >> self._bucket_shift],
            *seed_shard.term_codes(order),
            self.doc_ids[candidates],
            self._weighting,
            tuple((np.flatnonzero(np.diff(cluster_ids[order])) + 1).tolist()),
        )
        return search, self.doc_ids[seeds].searchsorted(seed_shard.doc_ids[order])

    def _if_several_shards(self, num_entries: int) -> int:
        return num_entries if num_entries * BYTES_PER_POSTING > self._shard_bytes else 0

    def _shard_of(self, doc_ids: np.ndarray) -> _Shard:
        postings = self._map_postings(
            partial(_read_postings, doc_ids=doc_ids)
        ).toArrow()
        return merge_shards(
            list(map(_Shard._make, _deserialize_arrays(postings.to_batches())))
        )

    def _map_postings(self, func: Callable, schema: str = "found binary") -> DataFrame:
        postings_df = self._shards.select("postings").coalesce(
            self._context.defaultParallelism
        )
        return map_batches(postings_df, func, schema)


def _serialize_arrays(*values: np.ndarray) -> pa.Array:
    """Serialize arrays into one binary value to avoid per-element processing in Spark."""
    stream = io.BytesIO()
    for array in values:
        np.save(stream, array)
    return pa.array([stream.getvalue()], pa.binary())


def _deserialize_arrays(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for value in batch.column(0):
            stream = pa.BufferReader(value.as_buffer())
            values = []
            while stream.tell() < stream.size():
                values.append(np.load(stream))
            yield values


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the texts of each shard. A minimum size per text also bounds a shard's row count."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().clip(min=MIN_TEXT_BYTES)
        for chunk in arrays.split_by_size(sizes, shard_bytes):
            yield batch[chunk]


def _index_shard(
    texts: pa.RecordBatch, count_tokens: Callable, bucket_shift: int
) -> pa.RecordBatch:
    """Index texts into one row of postings, document stats and per-bucket document frequencies."""
    chunks = (
        texts[chunk] for chunk in arrays.split_by_bytes(texts["text"], TEXT_BATCH_BYTES)
    )
    shards, *chunk_stats = zip(
        *(_index_texts(chunk, count_tokens, bucket_shift) for chunk in chunks)
    )
    shard, (token_counts, term_counts, buckets) = merge_shards(shards), map(
        np.concatenate, chunk_stats
    )
    unique_buckets, doc_freqs = np.unique(buckets, return_counts=True)

    def to_struct_list(**columns: np.ndarray) -> pa.Array:
        rows = pa.record_batch(columns).to_struct_array()
        return arrays.to_list_array(rows, np.array([0, len(rows)]))

    doc_stats = to_struct_list(
        doc_id=shard.doc_ids, tokens=token_counts, words=shard.words, terms=term_counts
    )
    return pa.record_batch(
        {
            "postings": _serialize_arrays(*shard),
            "documents": doc_stats,
            "frequencies": to_struct_list(
                term=unique_buckets, documents=doc_freqs.astype(np.int32)
            ),
        }
    )


def _index_texts(
    texts: pa.RecordBatch, count_tokens: Callable, bucket_shift: int
) -> tuple[_Shard, np.ndarray, np.ndarray, np.ndarray]:
    """Return the postings, plus each text's token count, term count and distinct term buckets."""
    words = Words.between_spaces(texts["text"])
    token_counts = count_tokens(texts["text"], words)
    words = words.normalized()
    vocabulary, codes = np.unique(words.hashes(), return_inverse=True)
    terms, term_freqs, offsets = words.bags(codes)
    doc_indices = arrays.offsets_to_row_indices(offsets)
    term_order = arrays.narrow(terms).argsort(kind="stable")
    doc_ids = texts["doc_id"].to_numpy()
    doc_lengths = np.diff(words.offsets)
    postings = (
        np.bincount(terms, minlength=len(vocabulary)),
        doc_indices[term_order],
        term_freqs[term_order],
    )
    shard = _Shard(doc_ids, doc_lengths, vocabulary, *map(arrays.narrow, postings))

    buckets = (vocabulary >> bucket_shift).astype(np.int32)[terms]
    is_first = (np.diff(buckets, prepend=-1) != 0) | (
        np.diff(doc_indices, prepend=-1) != 0
    )
    return shard, token_counts, np.diff(offsets), buckets[is_first]


def _rarity(shards: DataFrame, num_docs: int, frequency_bits: int) -> np.ndarray:
    """Compute each bucket's inverse document frequency, collecting at most one row per bucket."""
    bucket_counts = (
        shards.select(inline("frequencies"))
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(1 << frequency_bits)
    doc_freqs[bucket_counts["term"].to_numpy()] = bucket_counts["documents"].to_numpy()
    return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)


def _compact_shards(
    batches: Iterator[pa.RecordBatch], doc_ids: Broadcast, kinds: Kinds, limit: int
) -> Iterator[pa.RecordBatch]:
    for shard in reshard_by_cluster(
        map(_Shard._make, _deserialize_arrays(batches)), doc_ids.value, kinds, limit
    ):
        yield pa.record_batch({"postings": _serialize_arrays(*shard)})


def _read_postings(
    batches: Iterator[pa.RecordBatch], doc_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one shard with this partition's postings for the sorted ``doc_ids``, if any match."""
    matched_shards = []
    for shard in map(_Shard._make, _deserialize_arrays(batches)):
        doc_mask = arrays.find_sorted_indices(doc_ids, shard.doc_ids) >= 0
        if doc_mask.any():
            matched_shards.append(shard.restricted(doc_mask))
    if matched_shards:
        yield pa.record_batch(
            {"found": _serialize_arrays(*merge_shards(matched_shards))}
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], search: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    top_keys = _find_top_k_keys(
        map(_Shard._make, _deserialize_arrays(batches)), search.value, depth
    )
    if top_keys.size:
        yield pa.record_batch({"found": _serialize_arrays(top_keys)})


def _merge_search_results(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    top_keys = _merge_top_k((keys for (keys,) in _deserialize_arrays(batches)), depth)
    if top_keys is not None:
        yield pa.record_batch({"found": _serialize_arrays(top_keys)})


def _merge_top_k(
    partial_results: Iterable[np.ndarray], depth: int
) -> np.ndarray | None:
    """Return the ``depth`` largest keys per row across all partial results, unsorted."""
    top_keys = None
    for keys in partial_results:
        top_keys = keys if top_keys is None else np.hstack([top_keys, keys])
        if top_keys.shape[1] > depth:
            top_keys.partition(-depth)
            top_keys = top_keys[:, -depth:].copy()
    return top_keys


def _find_top_k_keys(
    shards: Iterable[_Shard], search: _Search, depth: int
) -> np.ndarray:
    """Return the ``depth`` largest candidate keys in ``shards``, one unsorted row per query.

    All candidates are scored, but a query skips ranking unless a score reaches its top-k minimum.
    """
    top_keys = np.full((len(search.offsets) - 1, depth), -1)
    num_candidates = 0
    for shard in shards:
        candidates = np.flatnonzero(
            arrays.find_sorted_indices(search.candidates, shard.doc_ids) >= 0
        )
        num_candidates += len(candidates)
        for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            _rank_candidates(
                top_keys,
                shard,
                candidates[start : start + _CANDIDATE_BATCH_SIZE],
                search,
            )
    return (
        top_keys
        if num_candidates >= depth
        else np.sort(top_keys)[:, depth - num_candidates :]
    )


def _rank_candidates(
    top_keys: np.ndarray, shard: _Shard, candidates: np.ndarray, search: _Search
) -> None:
    """Rank ``candidates`` into ``top_keys``, holding one query group's scores at a time."""
    postings = _build_weighted_postings(shard, candidates, search)
    candidate_bits = search.weighting.candidate_bits
    tie_breakers = (
        len(search.candidates)
        - 1
        - search.candidates.searchsorted(shard.doc_ids[candidates])
    )
    for group in search.groups(_SCORE_BATCH_SIZE // len(candidates)):
        _update_top_k(
            top_keys[group],
            _compute_scores(shard, candidates, search.only(group), postings),
            tie_breakers,
            candidate_bits,
        )


def _update_top_k(
    top_keys: np.ndarray,
    scores: np.ndarray,
    tie_breakers: np.ndarray,
    candidate_bits: int,
) -> None:
    """Merge larger keys into ``top_keys`` in place, keeping each row's minimum in column 0."""
    depth = top_keys.shape[1]
    rows_to_update = np.flatnonzero(
        scores.max(axis=1) >= top_keys[:, 0] >> candidate_bits
    )
    buffer = np.empty((_RANK_BATCH_SIZE, depth + len(tie_breakers)), np.int64)
    for start in range(0, len(rows_to_update), _RANK_BATCH_SIZE):
        rows = rows_to_update[start : start + _RANK_BATCH_SIZE]
        keys = buffer[: len(rows)]
        keys[:, depth:] = scores[rows]
        keys <<= candidate_bits
        keys[:, depth:] |= tie_breakers
        keys[:, :depth] = top_keys[rows]
        keys.partition(-depth)
        top_keys[rows] = keys[:, -depth:]


def _build_weighted_postings(
    shard: _Shard, candidates: np.ndarray, search: _Search
) -> _PostingLists:
    """Build BM25-weighted postings for the query terms in ``candidates``, a few lists at a time."""
    query_codes = arrays.find_sorted_indices(search.vocabulary, shard.terms)
    doc_mask = np.zeros(len(shard.doc_ids), bool)
    doc_mask[candidates] = True
    posting_mask = np.repeat(query_codes >= 0, shard.list_lengths) & doc_mask.take(
        shard.documents
    )
    offsets = arrays.lengths_to_offsets(shard.list_lengths)
    posting_counts = arrays.reduce_rows(posting_mask.astype(np.int32), offsets)
    matched_terms = np.flatnonzero(posting_counts > 0)
    codes = query_codes.take(matched_terms)
    posting_counts = posting_counts.take(matched_terms)
    lengths = np.zeros(len(search.vocabulary), np.int32)
    lengths[codes] = posting_counts

    params = search.weighting
    postings = _PostingLists(lengths, len(candidates))
    length_norms = params.saturation * (
        1 + params.length_weight * (shard.words / params.mean_words - 1)
    )
    columns = np.cumsum(doc_mask) - 1
    for chunk in arrays.split_by_size(posting_counts, _ADD_BATCH_SIZE):
        start = offsets[matched_terms[chunk.start]]
        stop = offsets[matched_terms[chunk.stop - 1] + 1]
        posting_indices = start + np.flatnonzero(posting_mask[start:stop])
        doc_indices = shard.documents.take(posting_indices).astype(np.intp)
        term_freqs = shard.counts.take(posting_indices)
        weights = term_freqs * ((params.saturation + 1) / params.unit)
        weights /= length_norms.take(doc_indices) + term_freqs
        weights *= np.repeat(search.rarity.take(codes[chunk]), posting_counts[chunk])
        postings.fill(
            codes[chunk], columns.take(doc_indices), np.rint(weights, out=weights)
        )
    return postings


def _compute_scores(
    shard: _Shard,
    candidates: np.ndarray,
    search: _Search,
    postings: _PostingLists | None = None,
) -> np.ndarray:
    """Compute the quantized score of each query against each document in ``candidates``.

    Query groups can reuse the candidates' ``postings``. Long queries are processed a few at a time
    to bound memory usage.
    """
    postings = postings or _build_weighted_postings(shard, candidates, search)
    scores = np.empty((len(search.offsets) - 1, len(candidates)))
    for chunk in arrays.split_by_size(np.diff(search.offsets), _TERM_BATCH_SIZE):
        offsets = search.offsets[chunk.start : chunk.stop + 1]
        codes = search.codes[offsets[0] : offsets[-1]]
        codes, offsets = _filter_codes(
            postings.lengths.take(codes) > 0, codes, offsets - offsets[0]
        )
        common_codes = _select_common_terms(
            scores[chunk].shape, codes, postings.lengths
        )
        index_by_code = np.full(len(postings.lengths), -1, np.int32)
        index_by_code[common_codes] = np.arange(len(common_codes))
        indices = index_by_code.take(codes)
        _score_common_terms(
            scores[chunk],
            common_codes,
            *_filter_codes(indices >= 0, indices, offsets),
            postings,
        )
        postings.add_to(scores[chunk], *_filter_codes(indices < 0, codes, offsets))
    return scores


def _filter_codes(
    mask: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes selected by ``mask`` and each query's offset into them."""
    indices = np.flatnonzero(mask)
    return codes.take(indices), indices.searchsorted(offsets)


def _select_common_terms(
    shape: tuple[int, int], codes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the distinct codes that are cheaper to score by matmul than by scatter-add."""
    threshold = _COMMON_TERM_FRACTION * shape[1]
    terms, query_counts = np.unique(
        codes[lengths.take(codes) > int(threshold)], return_counts=True
    )
    return terms[
        (query_counts - 1) * lengths.take(terms)
        > threshold * (shape[0] + _SETUP_COST_IN_QUERIES)
    ]


def _score_common_terms(
    scores: np.ndarray,
    common_codes: np.ndarray,
    indices: np.ndarray,
    offsets: np.ndarray,
    postings: _PostingLists,
) -> None:
    """Set row ``i`` to the summed postings of ``common_codes[indices[offsets[i]:offsets[i + 1]]]``."""
    if not len(common_codes):
        scores.fill(0)
        return
    query_indices = arrays.offsets_to_row_indices(offsets)
    batch_size = max(1, _SCORE_BATCH_SIZE // max(scores.shape))
    buffer = np.empty((min(batch_size, len(common_codes)), scores.shape[1]))
    for start in range(0, len(common_codes), batch_size):
        batch = common_codes[start : start + batch_size]
        query_matrix = np.zeros((len(scores), len(batch)))
        weight_matrix = buffer[: len(batch)]
        in_batch = np.flatnonzero((indices >= start) & (indices < start + batch_size))
        query_matrix.ravel()[
            query_indices.take(in_batch) * len(batch) + indices.take(in_batch) - start
        ] = 1
        weight_matrix.fill(0)
        postings.add_to(weight_matrix, batch, np.arange(len(batch) + 1))
        for column_start in range(0, scores.shape[1], _MATMUL_BATCH_SIZE):
            columns = slice(column_start, column_start + _MATMUL_BATCH_SIZE)
            if start:
                scores[:, columns] += query_matrix @ weight_matrix[:, columns]
            else:
                np.matmul(
                    query_matrix, weight_matrix[:, columns], out=scores[:, columns]
                )
