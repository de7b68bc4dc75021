"""Inverted index shards, and resharding by cluster to co-locate similar documents.

Documents of the same language or type share frequent terms. In a shard of similar documents, those
terms can be scored with a small matrix product, and unrelated queries match few postings.
Clustering only affects document placement: every query still runs against every shard.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillbook.llm import arrays

MIN_TEXT_BYTES = 1024
BYTES_PER_POSTING = 8
_NUM_CLUSTERS = 8
_NUM_CLUSTERING_TERMS = 256
_CLUSTERING_ITERATIONS = 8


class Shard(NamedTuple):
    """Posting lists (documents and term frequencies) for the sorted word hashes in ``terms``."""

    doc_ids: np.ndarray
    words: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    documents: np.ndarray
    counts: np.ndarray

    def restricted(self, doc_mask: np.ndarray) -> "Shard":
        """Return a shard containing only the documents selected by ``doc_mask``."""
        posting_indices = np.flatnonzero(doc_mask.take(self.documents))
        lengths = np.diff(
            posting_indices.searchsorted(arrays.lengths_to_offsets(self.list_lengths))
        )
        doc_indices = (np.cumsum(doc_mask) - 1).take(
            self.documents.take(posting_indices)
        )
        term_mask = lengths > 0
        posting_arrays = map(
            arrays.narrow,
            (lengths[term_mask], doc_indices, self.counts.take(posting_indices)),
        )
        return Shard(
            self.doc_ids[doc_mask],
            self.words[doc_mask],
            self.terms[term_mask],
            *posting_arrays
        )

    def term_codes(self, doc_order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``terms``, grouped by document in ``doc_order``, and row offsets."""
        row_indices = arrays.narrow(doc_order.argsort())[self.documents]
        codes = np.repeat(np.arange(len(self.terms), dtype=np.int32), self.list_lengths)
        offsets = arrays.lengths_to_offsets(
            np.bincount(row_indices, minlength=len(doc_order))
        )
        return codes.take(row_indices.argsort(kind="stable")), offsets

    def size(self) -> int:
        """Estimate the shard size in bytes of text. Even empty documents have a minimum cost."""
        return max(
            len(self.counts) * BYTES_PER_POSTING, len(self.doc_ids) * MIN_TEXT_BYTES
        )


@dataclass(frozen=True)
class Kinds:
    """Document clusters based on the presence of frequent ``terms``."""

    terms: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, offsets: np.ndarray) -> "Kinds":
        """Fit spherical k-means. Document ``i`` contains ``terms[offsets[i]:offsets[i + 1]]``."""
        vocabulary, frequencies = np.unique(terms, return_counts=True)
        top_terms = np.sort(
            vocabulary[frequencies.argsort(kind="stable")[-_NUM_CLUSTERING_TERMS:]]
        )
        term_indices = arrays.find_sorted_indices(top_terms, terms)
        vectors = np.zeros((len(offsets) - 1, len(top_terms)), np.float32)
        vectors[
            arrays.offsets_to_row_indices(offsets)[term_indices >= 0],
            term_indices[term_indices >= 0],
        ] = 1
        vectors = _normalize_rows(vectors)
        rng = np.random.default_rng(0)
        centroids = vectors[:1]
        # k-means++ style seeding: strongly prefer vectors far from the existing centroids.
        while len(centroids) < _NUM_CLUSTERS:
            cum_weights = np.cumsum(
                (1 - (vectors @ centroids.T).max(axis=1)) ** 8 * vectors.any(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    vectors[cum_weights.searchsorted(rng.random() * cum_weights[-1])],
                ]
            )
        for _ in range(_CLUSTERING_ITERATIONS):
            cluster_ids = (vectors @ centroids.T).argmax(axis=1)
            centroids = _normalize_rows(
                (cluster_ids == np.arange(_NUM_CLUSTERS)[:, None]) @ vectors
            )
        return cls(top_terms, centroids)

    def of(self, shard: Shard) -> np.ndarray:
        """Return the cluster ID of each document in the shard."""
        term_indices = arrays.find_sorted_indices(shard.terms, self.terms)
        matched_features = np.flatnonzero(term_indices >= 0)
        lengths = shard.list_lengths[term_indices[matched_features]]
        posting_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(shard.list_lengths)[
                term_indices[matched_features]
            ],
            lengths,
        )
        term_doc_matrix = np.zeros((len(self.terms), len(shard.doc_ids)), np.float32)
        term_doc_matrix[
            np.repeat(matched_features, lengths), shard.documents[posting_indices]
        ] = 1
        return (self.centres @ term_doc_matrix).argmax(axis=0)


def reshard_by_cluster(
    shards: Iterable[Shard], doc_ids: np.ndarray, kinds: Kinds, shard_bytes: int
) -> Iterator[Shard]:
    """Filter postings to the sorted ``doc_ids`` and regroup them into shards by cluster.

    Buffers one output shard per cluster to bound memory. Small leftover shards are merged.
    """
    buffers = defaultdict(list)
    for shard in shards:
        doc_mask = arrays.find_sorted_indices(doc_ids, shard.doc_ids) >= 0
        cluster_ids = kinds.of(shard)
        for cluster_id in np.unique(cluster_ids[doc_mask]).tolist():
            part = shard.restricted(doc_mask & (cluster_ids == cluster_id))
            if (
                buffers[cluster_id]
                and sum(map(Shard.size, buffers[cluster_id])) + part.size()
                > shard_bytes
            ):
                yield merge_shards(buffers.pop(cluster_id))
            buffers[cluster_id].append(part)
    remaining_shards = [
        merge_shards(buffers.pop(cluster_id)) for cluster_id in sorted(buffers)
    ]
    for batch_slice in arrays.split_by_size(
        list(map(Shard.size, remaining_shards)), shard_bytes // 2
    ):
        yield merge_shards(remaining_shards[batch_slice])


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(min=1e-9)


def merge_shards(shards: list[Shard]) -> Shard:
    """Merge ``shards`` into a single shard with one posting list per term."""
    if len(shards) == 1:
        return shards[0]
    combined = Shard._make(map(np.concatenate, zip(*shards)))
    doc_offsets = arrays.narrow(
        arrays.lengths_to_offsets([len(shard.doc_ids) for shard in shards])
    )
    doc_indices = combined.documents + np.repeat(
        doc_offsets[:-1], [len(shard.counts) for shard in shards]
    )
    term_order = combined.terms.argsort(kind="stable")
    terms, group_starts = np.unique(combined.terms[term_order], return_index=True)
    lengths = combined.list_lengths[term_order].astype(np.int64)
    posting_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(combined.list_lengths)[term_order], lengths
    )
    posting_arrays = (
        np.add.reduceat(lengths, group_starts),
        doc_indices[posting_indices],
        combined.counts[posting_indices],
    )
    return Shard(
        combined.doc_ids, combined.words, terms, *map(arrays.narrow, posting_arrays)
    )
