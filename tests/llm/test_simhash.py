import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.samples import (
    documents,
    get_texts_by_id,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillbook.llm.hamming_trie import HammingTrie
from tillbook.llm.queries import simhash_groups
from tillbook.llm.simhash import hamming_components, near_duplicate_groups


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=3):
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        is_disconnected = component_ids[left_id] != component_ids[right_id]
        if (
            is_disconnected
            and ((fingerprints[left_id] ^ fingerprints[right_id]) % 2**64).bit_count()
            <= max_distance
        ):
            new_root, old_root = sorted(
                [component_ids[left_id], component_ids[right_id]]
            )
            component_ids = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in component_ids.items()
            }
    return component_ids


def generate_fingerprint_chains(count):
    """Generate chains of fingerprints by flipping random bits in earlier values."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        distance = rng.choice([0, 1, 2, 3, 4, 30])
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    rng.shuffle(fingerprints)
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_hamming_trie_finds_each_pair_within_distance_once(distance):
    fingerprints = np.unique(generate_fingerprint_chains(2_500))
    batches = HammingTrie(
        fingerprints, np.ones(len(fingerprints) - 1, bool)
    ).close_pairs(distance)
    actual_pairs = sorted(
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch)
    )
    within_distance = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, 1
    )
    assert actual_pairs == list(zip(*within_distance.nonzero()))


def test_splitting_large_tries_preserves_components(spark):
    fingerprints = dict(
        enumerate(generate_fingerprint_chains(600).view(np.int64).tolist())
    )
    fingerprints_df = table(
        spark, fingerprints.items(), doc_id=pa.int64(), fingerprint=pa.int64()
    )
    components_df = hamming_components(fingerprints_df, trie_leaves=25).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_rows(components_df) == sorted(
        reference_connected_components(fingerprints).items()
    )


def test_edge_cases_match_brute_force(spark):
    base_text = generate_text("base", 800)
    rows = [
        *((i, f"{base_text} {generate_text(i, i % 3)}") for i in range(20, 50)),
        (1, base_text.upper().replace(" ", " \t\n")),
        (2, None),
        (3, ""),
        (-4, " \x0b\x0c"),
        (5, "Ünï"),
        (6, "ünï"),
        (7, "two\u00a0joined words"),
        (8, "four words, tied bits"),
        (8, "four words, tied bits"),
        (9, generate_text("long", 70_000)),
        (None, base_text),
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    component_ids = reference_connected_components(fingerprints)
    expected = [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    )
    assert [
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    ] == expected
    assert {root for doc_id, _, root in actual if doc_id in (2, 3)} == {-4}


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = collect_sorted_rows(
        pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
    )
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    component_ids = reference_connected_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert collect_sorted_rows(simhash_groups(spark, str(data_dir))) == expected
