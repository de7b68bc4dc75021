"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated first, so any number of copies becomes a single leaf. The distinct
fingerprints are then matched by traversing binary tries. Spark handles the top level through
partitioning: two fingerprints that differ in at most ``d`` bits agree on at least one of any
``d + 1`` disjoint bit blocks, so each value of each block gets its own trie. Tries too large for
one task are split recursively on their remaining bits by the same rule. Tasks return spanning
trees instead of all pairs, and Spark merges them into connected components.
"""

from collections.abc import Collection
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillbook.llm.corpus import deduplicate_documents
from tillbook.llm.execution import map_shards, store, make_text_udf
from tillbook.llm.hamming_trie import HammingTrie
from tillbook.operators import skew
from tillbook.operators.components import connected_components

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    The text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    words joined by spaces, or all words if there are fewer. A bit is 1 if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. Null and blank texts return 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(values, pa.int64())

    return make_text_udf(fingerprint_batch, "long")(
        coalesce(text, lit("")).cast("binary")
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in the component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and
    blank texts have fingerprint 0 and are matched like any other. Rows with a null id are dropped,
    duplicate ids keep their maximum text, and other columns are ignored. Empty input returns an
    empty result.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = store(
        deduplicate_documents(documents).select("doc_id", fingerprint), "fingerprints"
    )
    return hamming_components(fingerprints, max_distance)


def hamming_components(
    fingerprints: DataFrame, max_distance: int = 3, trie_leaves: int = 50_000
) -> DataFrame:
    """Add ``component_id`` to a materialised DataFrame with one ``fingerprint`` per ``doc_id``.

    ``trie_leaves`` limits trie size, and therefore task size. It does not affect the result.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be from 0 to 16")
    agg_exprs = F.min("doc_id").alias("node"), count("*").alias("rows")
    leaves = store(fingerprints.groupBy("fingerprint").agg(*agg_exprs), "leaves")
    tries, num_rows = _partition_into_tries(
        leaves, max_distance, max(trie_leaves, 2**max_distance)
    )
    shard = pmod(xxhash64("fixed", "root"), lit(num_rows // trie_leaves + 1))
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = map_shards(
        tries.withColumn("shard", shard), find_edges, "node long, lowest long"
    )

    components = leaves.join(
        connected_components(edges, "node", "lowest"), "node", "left"
    ).select("fingerprint", coalesce("component", "node").alias("component_id"))
    joined = skew.salted_join(
        fingerprints, components, ["fingerprint"], leaves.drop("node")
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _partition_into_tries(
    leaves: DataFrame, max_distance: int, limit: int
) -> tuple[DataFrame, int]:
    """Replicate leaves into tries of at most ``limit`` rows, co-locating each near-duplicate pair.

    A trie is keyed by a bit mask (``fixed``) and the value of the masked bits (``root``). Returns
    the DataFrame and its row count. Each split fixes more bits, so only a few rounds are needed.
    """
    trie_keys = ["fixed", "root"]
    pending = leaves.selectExpr("fingerprint", "node", "0L AS fixed")
    masks = {0}
    completed_dfs, num_rows = [], 0
    while True:
        exploded = pending.select(
            "fingerprint", "node", explode(_expand_masks(masks, max_distance))
        )
        exploded = exploded.selectExpr(
            "col AS fixed", "fingerprint & col AS root", "fingerprint", "node"
        )
        trie_sizes = exploded.groupBy(*trie_keys).count()
        is_oversized = col("count") > limit
        num_completed, masks = trie_sizes.agg(
            F.sum(when(~is_oversized, col("count"))),
            collect_set(when(is_oversized, col("fixed"))),
        ).first()
        num_rows += num_completed or 0
        if not masks:
            return reduce(DataFrame.unionByName, [*completed_dfs, exploded]), num_rows
        oversized_tries = store(trie_sizes.where(is_oversized), "large-tries")
        completed_dfs.append(exploded.join(oversized_tries, trie_keys, "left_anti"))
        pending = store(
            exploded.join(oversized_tries, trie_keys, "left_semi"), "crowded-leaves"
        )


def _expand_masks(masks: Collection[int], max_distance: int) -> Column:
    """Map a row's mask (one of ``masks``) to child masks that each fix one block of free bits."""
    bit_values = [1 << bit for bit in range(63)] + [-(1 << 63)]
    num_blocks = max_distance + 1

    def format_child_masks(mask: int) -> str:
        free_bits = [value for value in bit_values if not mask & value]
        return ", ".join(
            f"{mask + sum(free_bits[block::num_blocks])}L"
            for block in range(num_blocks)
        )

    entries = ", ".join(f"{mask}L, array({format_child_masks(mask)})" for mask in masks)
    return expr(f"map({entries})[fixed]")


def _find_spanning_edges(leaves: pa.Table, max_distance: int) -> pa.Table:
    """Return edges linking each node to the minimum node of its component within the shard."""
    leaves = leaves.sort_by(
        [(name, "ascending") for name in ("fixed", "root", "fingerprint")]
    )
    fixed = leaves["fixed"].to_numpy()
    root = leaves["root"].to_numpy()
    # Flipping the sign bit converts signed order to unsigned order and preserves Hamming distances.
    fingerprints = leaves["fingerprint"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
    trie = HammingTrie(
        fingerprints, (fixed[1:] == fixed[:-1]) & (root[1:] == root[:-1])
    )
    nodes, leaf_to_node = np.unique(leaves["node"].to_numpy(), return_inverse=True)
    parents = np.arange(len(nodes))
    for left, right in trie.close_pairs(max_distance):
        parents = _union_sets(parents, leaf_to_node[left], leaf_to_node[right])
    has_parent = nodes != nodes[parents]
    return pa.table({"node": nodes[has_parent], "lowest": nodes[parents][has_parent]})


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets using union-find. ``parents`` maps each element to its set's root."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
