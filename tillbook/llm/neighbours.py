"""Approximate Euclidean nearest neighbour search using multi-probe p-stable LSH.

Each table hashes a vector by quantizing several Gaussian projections into slots (Datar et al.,
2004). A query probes its own bucket, then buckets one slot away in the projections where it is
closest to a boundary, ordered by estimated success probability (Lv et al., "Multi-Probe LSH",
2007). Candidates from all tables are merged and ranked by exact distance.

The index is sharded by a hash of the id, which avoids skew even if one bucket holds a third of all
rows. Query blocks are replicated to every shard, and each shard returns its local top k. Bucket
sizes are not capped.
"""

import heapq
import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillbook.llm import arrays
from tillbook.llm.corpus import deduplicate_by_id
from tillbook.llm.execution import cogroup_shards, store

log = logging.getLogger(__name__)

_WIDTH_GROWTH_FACTOR = 1.08


@dataclass(frozen=True)
class SearchSettings:
    """LSH settings: ``tables`` of ``projections`` hashes each, with ``probes`` probes per table.

    The slot width is the smallest at which a sample of ``pilot_rows`` rows reaches
    ``target_recall`` against the full dataset. Each task holds ``block_values`` vector components
    from the index and as many from the queries; this bounds memory without affecting the result.
    """

    tables: int = 16
    projections: int = 14
    probes: int = 96
    target_recall: float = 0.97
    pilot_rows: int = 100
    block_values: int = 1 << 21
    seed: int = 0


@dataclass(frozen=True)
class StableHashes:
    """Hash functions for all tables. A bucket key is a random linear combination of its slots."""

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    table_keys: np.ndarray
    perturbations: np.ndarray
    probes: int
    width: float = 1.0

    @classmethod
    def draw(cls, dimensions: int, settings: SearchSettings) -> "StableHashes":
        """Sample random hash functions and precompute twice as many perturbation sets as probes."""
        rng = np.random.default_rng(settings.seed)
        shape = settings.tables, settings.projections
        sets = list(
            islice(
                _generate_perturbation_sets(settings.projections), 2 * settings.probes
            )
        )
        perturbations = np.zeros((2 * settings.projections, len(sets)), np.int64)
        for column, boundaries in enumerate(sets):
            perturbations[list(boundaries), column] = 1
        return cls(
            directions=rng.normal(size=(*shape, dimensions)),
            shifts=rng.random(shape),
            factors=rng.integers(1 << 62, size=shape),
            table_keys=rng.integers(1 << 62, size=settings.tables),
            perturbations=perturbations,
            probes=settings.probes,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(np.floor(self._positions(vectors)))

    def probe_sequence(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe in each table, most likely first.

        The probability that a neighbour is in a bucket decreases with the sum of squared distances
        from the query to the slot boundaries crossed to reach it.
        """
        position = self._positions(query)
        slots = np.floor(position)
        distances = np.hstack([position - slots, slots + 1 - position])
        boundary_order = distances.argsort(axis=1, kind="stable")
        costs = (
            np.take_along_axis(distances, boundary_order, 1) ** 2 @ self.perturbations
        )
        key_deltas = np.take_along_axis(
            np.hstack([-self.factors, self.factors]), boundary_order, 1
        )
        keys = self._keys(slots)[:, None] + key_deltas @ self.perturbations
        return np.take_along_axis(
            keys, costs.argsort(axis=1, kind="stable")[:, : self.probes], 1
        )

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        positions = (
            np.tensordot(vectors, self.directions, (-1, -1)) / self.width + self.shifts
        )
        return np.nan_to_num(positions).clip(-(2.0**62), 2.0**62)

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.factors).sum(axis=-1) + self.table_keys


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, 1-based ``rank``,
    ``vec_id`` and the exact ``distance`` in double precision; ties go to the smaller id. Queries
    with fewer than ``k`` candidates fall back to brute force, so each gets ``k`` neighbours or all
    that are available.

    Rows are dropped if the id is null or the vector is null, is all zeros, has a null or non-finite
    component, or differs from the most common length. Duplicate ids keep the maximum vector, and
    other columns are ignored. Empty input produces an empty result.
    """
    vectors, queries = _clean_vectors(vectors), _clean_vectors(queries)
    dimension_counts = vectors.groupBy(size("vector").alias("dimensions")).count()
    dimensions, num_rows = dimension_counts.orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    vectors, queries = (
        df.where(size("vector") == dimensions) for df in (vectors, queries)
    )
    grid = _SearchGrid(
        vectors, num_rows, max(settings.block_values // dimensions, 1), k
    )

    results = store(
        grid.search(queries, _fit_hashes(grid, dimensions, settings)), "neighbours"
    )
    complete = results.where(col("rank") == k).select(col("query_id").alias("id"))
    incomplete = queries.join(complete, "id", "left_anti")
    if incomplete.isEmpty():
        return results
    results = results.join(
        complete.withColumnRenamed("id", "query_id"), "query_id", "left_semi"
    )
    return results.unionByName(grid.search(incomplete, hashes=None))


@dataclass(frozen=True)
class _SearchGrid:
    """Cross product of index shards and query blocks, each of about ``block_rows`` rows."""

    vectors: DataFrame
    rows: int
    block_rows: int
    k: int

    def search(self, queries: DataFrame, hashes: StableHashes | None) -> DataFrame:
        """Return the top ``k`` candidates per query, using brute force if ``hashes`` is None."""
        num_shards, num_blocks = (
            n // self.block_rows + 1 for n in (self.rows, queries.count())
        )

        def hash_id(num_partitions: int) -> Column:
            return pmod(xxhash64("id"), lit(num_partitions))

        def replicate(df: DataFrame, copies: int, cell_id: Column) -> DataFrame:
            replicated = df.withColumn(
                "copy", explode(sequence(lit(0), lit(copies - 1)))
            )
            return replicated.select(cell_id.alias("shard"), "id", "vector")

        candidates = cogroup_shards(
            replicate(
                self.vectors, num_blocks, hash_id(num_shards) * num_blocks + col("copy")
            ),
            replicate(
                queries,
                num_shards,
                col("copy").cast("long") * num_blocks + hash_id(num_blocks),
            ),
            partial(_search_cell, hashes=hashes, k=self.k),
            "query_id long, vec_id long, distance double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
        return ranked.where(col("rank") <= self.k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr("CAST(vec_id AS long) AS id", "embedding AS vector")
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.where(is_finite & exists("vector", lambda value: value != 0))
    return deduplicate_by_id(valid_df, "id", "vector")


def _fit_hashes(
    grid: _SearchGrid, dimensions: int, settings: SearchSettings
) -> StableHashes:
    """Increase the slot width until a bounded sample reaches the target recall vs. brute force."""
    hashes = StableHashes.draw(dimensions, settings)
    sample = (
        grid.vectors.orderBy(F.hash("id"), "id").limit(settings.pilot_rows).toArrow()
    )
    exact_knn = grid.search(
        grid.vectors.sparkSession.createDataFrame(sample), hashes=None
    )
    exact_knn = grid.vectors.join(
        broadcast(exact_knn), col("id") == col("vec_id")
    ).toArrow()
    distances = exact_knn["distance"].to_numpy()
    distances = distances[(distances > 0) & np.isfinite(distances)]
    if not len(distances):
        return hashes

    query_ids = exact_knn["query_id"].to_numpy()
    neighbours = _to_matrix(exact_knn)
    width = float(np.quantile(distances, 0.25))
    while True:
        hashes = replace(hashes, width=width)
        buckets = hashes.buckets(neighbours)
        hits = sum(
            np.isin(buckets[query_ids == query_id], hashes.probe_sequence(query))
            .any(axis=1)
            .sum()
            for query_id, query in zip(sample["id"].to_numpy(), _to_matrix(sample))
        )
        if hits >= min(settings.target_recall, 1) * len(exact_knn):
            log.info(
                "slot width %.4g gives a pilot recall of %.3f",
                width,
                hits / len(exact_knn),
            )
            return hashes
        width *= _WIDTH_GROWTH_FACTOR


def _generate_perturbation_sets(projections: int) -> Iterator[tuple[int, ...]]:
    """Yield sets of slot boundaries to cross, by increasing expected cost. Boundary 0 is nearest.

    Boundaries ``j`` and ``last - j`` are opposite sides of the same slot, so no set contains both.
    """
    last = 2 * projections - 1
    rank = np.arange(1, projections + 1)
    near_costs = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    expected_costs = np.concatenate(
        [near_costs, (1 - rank / (projections + 1) + near_costs)[::-1]]
    )
    yield ()
    heap = [(expected_costs[0], (0,))]
    while heap:
        _, boundaries = heapq.heappop(heap)
        if not any(last - boundary in boundaries for boundary in boundaries):
            yield boundaries
        if boundaries[-1] < last:
            for prefix in (boundaries[:-1], boundaries):
                successor = (*prefix, boundaries[-1] + 1)
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _find_candidates(
    vectors: np.ndarray, queries: np.ndarray, hashes: StableHashes | None
) -> Iterator[np.ndarray]:
    """Yield the distinct row indices in each query's probed buckets, or all without ``hashes``."""
    if hashes is None:
        yield from [np.arange(len(vectors))] * len(queries)
        return
    chunks = np.array_split(vectors, len(vectors) // 4096 + 1)
    keys = np.concatenate([hashes.buckets(chunk) for chunk in chunks]).ravel()
    order = keys.argsort()
    keys = keys[order]
    rows = order // len(hashes.table_keys)
    for query in queries:
        probes = hashes.probe_sequence(query).ravel()
        starts = keys.searchsorted(probes)
        hits = np.sort(
            rows[
                arrays.concat_ranges(
                    starts, keys.searchsorted(probes, "right") - starts
                )
            ]
        )
        yield hits[np.diff(hits, prepend=-1) > 0]


def _search_cell(
    shard: pa.Table, block: pa.Table, hashes: StableHashes | None, k: int
) -> pa.Table:
    """Return the ``k`` nearest candidates in ``shard`` for each query in ``block``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        vectors = _to_matrix(shard)
        queries = _to_matrix(block)
        candidates = _find_candidates(vectors, queries, hashes)
        for query_id, query, rows in zip(block["id"].to_numpy(), queries, candidates):
            rows = rows[ids[rows] != query_id]
            differences = vectors.take(rows, axis=0) - query
            distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
            top_k = distances.argsort(kind="stable")[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "distance"]
    )
