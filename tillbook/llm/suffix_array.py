"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted LCP array.

Follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
A suffix is *S-type* if it sorts before the next suffix in the text, and *L-type* otherwise.
An S-type suffix that follows an L-type suffix is *leftmost S-type* (LMS).
"""

import numpy as np

_PENDING = -1
_BLOCK_BITS = 15
_BLOCK = 1 << _BLOCK_BITS


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the bytes ``data``, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, indexed by text position.

    Bytes are compared, eight at a time, only at irreducible positions, where the two suffixes are
    preceded by different bytes. Every other length is the previous position's length minus one.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[order[1:]] = order[:-1]
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (data[:-1] != padded[prev_suffix[1:] - 1]) | (
        prev_suffix[1:] == 0
    )

    match_end = np.zeros(size, np.int32)
    for offset in range(0, size, 8 * _BLOCK):
        starts = offset + np.flatnonzero(is_irreducible[offset : offset + 8 * _BLOCK])
        pos, prev_pos = starts, prev_suffix[starts]
        while len(starts):
            diff_bits = uint64_view[pos] ^ uint64_view[prev_pos]
            match_length = (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            match_length = np.minimum(match_length, size - np.maximum(pos, prev_pos))
            match_end[starts] = pos + match_length
            active = np.flatnonzero(match_length == 8)
            starts = starts[active]
            pos = pos[active] + 8
            prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_end) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        order = np.empty(len(text), np.int32)
        order[np.cumsum(bucket_sizes)[text] - 1] = np.arange(len(text))
        return order
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)

    by_first_symbol = lms_starts[np.argsort(text[lms_starts], kind="stable")]
    by_substring = _induced_sort(text, is_s_type, bucket_sizes, by_first_symbol)
    by_substring = by_substring[is_lms[by_substring]]
    by_suffix = lms_starts[
        _sort_suffixes(_name_substrings(text, lms_starts, by_substring))
    ]
    return _induced_sort(text, is_s_type, bucket_sizes, by_suffix)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag the S-type suffixes. A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = (text[:-1] < text[1:])[run_ends]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _name_substrings(
    text: np.ndarray, lms_starts: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its rank."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_starts[:-1]] = np.diff(lms_starts)
    lengths = by_position[sorted_lms]
    differs = lengths[1:] != lengths[:-1]
    tied_pairs, depth = np.flatnonzero(~differs), 0
    while len(tied_pairs):
        mismatch = (
            text[sorted_lms[tied_pairs] + depth]
            != text[sorted_lms[1:][tied_pairs] + depth]
        )
        differs[tied_pairs[mismatch]] = True
        tied_pairs = tied_pairs[~mismatch & (lengths[tied_pairs] > depth)]
        depth += 1
    by_position[sorted_lms] = np.concatenate([[0], np.cumsum(differs)])
    return by_position[lms_starts]


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Induce the order of L-type suffixes from ``sorted_lms``, then S-type suffixes from those."""
    size = len(text)
    bucket_ends = np.cumsum(bucket_sizes)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [bucket_sizes - s_type_counts, s_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Suffix 0 has no predecessor and induces nothing, so it is a placeholder for slots to skip.
    order = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    lms_bucket_ends = np.cumsum(
        np.bincount(text[sorted_lms], minlength=len(bucket_sizes))
    )
    order[
        (bucket_ends - lms_bucket_ends)[text[sorted_lms]] + np.arange(len(sorted_lms))
    ] = sorted_lms
    _induce_pass(order, np.roll(text * ~is_s_type, 1), bucket_ends - bucket_sizes)

    reversed_order = np.where(is_s_slot[::-1], np.int32(_PENDING), order[::-1])
    reversed_order[-1] = size - 1
    _induce_pass(reversed_order, np.roll(text * is_s_type, 1), size - bucket_ends)
    return reversed_order[::-1].copy()


def _induce_pass(
    order: np.ndarray, prev_symbols: np.ndarray, next_slot: np.ndarray
) -> None:
    """Scan ``order`` once, writing each suffix's predecessor to the next slot of its bucket.

    ``prev_symbols`` holds the symbol before each suffix, or 0 to skip that predecessor. All
    entries before the first pending slot are final, so they are processed as one block.
    """
    indices = np.arange(_BLOCK)
    offset, block_size = 0, _BLOCK
    while offset < len(order):
        block = order[offset : offset + block_size]
        first_pending = int(block.argmin())
        if block[first_pending] == _PENDING:
            block = block[:first_pending]
        offset = offset + len(block)
        block_size = min(4 * len(block) + 256, _BLOCK)

        symbols = prev_symbols.take(block)
        active = symbols.nonzero()[0]
        keys = (symbols.take(active).astype(np.int64) << _BLOCK_BITS) | active
        keys.sort()
        symbols = keys >> _BLOCK_BITS
        ranks = indices[: len(keys)]
        group_starts = ranks.copy()
        group_starts[1:] *= symbols[1:] != symbols[:-1]
        slots = next_slot.take(symbols) + ranks - np.maximum.accumulate(group_starts)
        order[slots] = block.take(keys & (_BLOCK - 1)) - 1
        np.add.at(next_slot, symbols, 1)
