"""Deduplicate long substrings across a corpus using sharded suffix arrays.

A *window* is a substring of ``min_length`` bytes within one document. Its *anchor* (minimizer) is
the minimum hash of its substrings of a shorter, fixed length. Equal windows have equal anchors, so
sharding by anchor co-locates all occurrences of a window and makes the shards independent.

1. Split texts into *pieces*: runs of consecutive windows with the same anchor.
2. Count the anchors. A piece whose anchor occurs once has no duplicates, so its bytes are never
   shuffled.
3. Partition the remaining pieces into fixed-size shards. In each shard, group equal windows with a
   suffix array and its LCP array, and mark all but the first occurrence as duplicates.
4. Salt heavily skewed anchors across multiple shards. Windows that occur first in their shard go
   through the same steps again with longer, more selective anchors.

Hashes are only used for partitioning. Duplicates are compared by bytes, so the result is exact.
"""

import math
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillbook.llm import arrays
from tillbook.llm.corpus import deduplicate_documents
from tillbook.llm.execution import map_shards, map_slices, store
from tillbook.llm.suffix_array import permuted_lcp_array, suffix_array

# Anchor length as a fraction of the window in the first passes. Later passes hash whole windows,
# so each shard emits one copy of a frequent window and the search converges quickly.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.75)
_MAX_WINDOWS_PER_PIECE = 256
_HASH_BATCH_SIZE = 1 << 16
# This byte is invalid in UTF-8. Placing it between pieces keeps matches short and the sort fast.
_SEPARATOR = b"\xff"

_PIECES_SCHEMA = (
    "doc_id long, offset int, start int, length int, anchor long, periodic boolean"
)
_MATCHES_SCHEMA = "doc_id long, start int, stop int, undecided binary"
_CLEANED_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary"
)


def remove_repeats(
    documents: DataFrame,
    min_length: int = 100,
    *,
    whole_characters: bool = False,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove all bytes covered by a ``min_length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Occurrences may overlap, never cross documents, and are matched against the original input.
    Returns ``doc_id``, ``n_bytes`` (original size), ``spans`` (the maximal removed ranges as byte
    offsets, ``stop`` exclusive) and ``kept`` (the remaining bytes). With ``whole_characters``,
    spans are extended to character boundaries so that ``kept`` is valid UTF-8. ``shard_bytes``
    controls memory per task and does not affect the result.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Rows with a
    null id are dropped, duplicate ids keep their maximum text, and other columns are ignored.
    Empty input returns an empty result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = deduplicate_documents(documents).select(
        "doc_id", col("text").cast("binary").alias("bytes")
    )
    # A document has at most one span per window, so its length bounds the collected list.
    spans_by_doc = (
        _find_repeated_spans(texts, min_length, shard_bytes)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "stop")).alias("spans"))
    )
    remove_fn = partial(_remove_spans, whole_characters=whole_characters)
    return map_slices(
        texts.join(spans_by_doc, "doc_id", "left"), "bytes", remove_fn, _CLEANED_SCHEMA
    )


def _find_repeated_spans(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return possibly overlapping spans that cover all duplicate windows."""
    segments = texts.withColumn("offset", lit(0)).where(length("bytes") >= window)
    span_dfs = []
    for ratio in chain(_ANCHOR_LENGTH_RATIOS, repeat(1)):
        matches = _search_segments(
            segments, window, math.ceil(ratio * window), shard_bytes
        )
        span_dfs.append(matches.where("undecided IS NULL").drop("undecided"))
        segments = matches.where("undecided IS NOT NULL").selectExpr(
            "doc_id", "undecided AS bytes", "start AS offset"
        )
        if segments.isEmpty():
            break
    return reduce(DataFrame.union, span_dfs)


def _search_segments(
    segments: DataFrame, window: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    """Run one duplicate search pass over text segments, each at an ``offset`` in its document."""
    split_fn = partial(_split_into_pieces, window=window, anchor_length=anchor_length)
    pieces = map_slices(segments, "bytes", split_fn, _PIECES_SCHEMA)
    pieces_per_salt = max(2, shard_bytes // (3 * window))
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(count("*").alias("pieces"), bool_or("periodic").alias("periodic"))
        .where("pieces > 1 OR periodic")
        .select("anchor", ceil(col("pieces") / pieces_per_salt).alias("lanes"))
    )
    salt = pmod(xxhash64("doc_id", "start"), col("lanes"))
    shard_key = F.hash("anchor", salt).alias("route")
    is_salted = (col("lanes") > 1).alias("salted")
    candidates = store(
        pieces.join(store(repeated_anchors, "anchors"), "anchor")
        .groupBy("doc_id", "offset")
        .agg(
            collect_list(struct("start", "length", shard_key, is_salted)).alias(
                "pieces"
            ),
            F.sum("length").alias("size"),
        ),
        "pieces",
    )
    num_shards = (candidates.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    pieces_with_bytes = map_slices(
        segments.join(candidates, ["doc_id", "offset"]),
        "bytes",
        _extract_piece_bytes,
        "doc_id long, start int, route int, salted boolean, bytes binary",
    )
    sharded = pieces_with_bytes.withColumn(
        "shard", pmod("route", lit(num_shards))
    ).drop("route")
    return store(
        map_shards(
            sharded, partial(_find_repeats_in_shard, window=window), _MATCHES_SCHEMA
        ),
        "repeats",
    )


def _split_into_pieces(
    segments: pa.RecordBatch, window: int, anchor_length: int
) -> pa.RecordBatch:
    """Split segments into pieces and return each piece's position and anchor."""
    data, offsets = arrays.flatten_bytes(segments["bytes"])
    _, starts, window_counts = _split_ranges(
        offsets[:-1], np.diff(offsets) - window + 1, _HASH_BATCH_SIZE
    )
    runs = [
        _find_anchor_runs(
            data, starts[batch], window_counts[batch], window, anchor_length
        )
        for batch in arrays.split_by_size(window_counts + window, _HASH_BATCH_SIZE)
    ]
    starts, window_counts, anchors, is_periodic = map(np.concatenate, zip(*runs))
    run_idx, starts, window_counts = _split_ranges(
        starts, window_counts, _MAX_WINDOWS_PER_PIECE
    )
    row_idx = offsets.searchsorted(starts, "right") - 1
    segment_offsets = segments["offset"].to_numpy()[row_idx]
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(row_idx),
            "offset": segment_offsets,
            "start": (starts - offsets[row_idx] + segment_offsets).astype(np.int32),
            "length": (window_counts + window - 1).astype(np.int32),
            "anchor": anchors[run_idx],
            "periodic": is_periodic[run_idx],
        }
    )


def _split_ranges(
    starts: np.ndarray, lengths: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks of at most ``limit``; return their range index, start and length."""
    chunk_counts = -(-lengths // limit)
    range_idx = np.repeat(np.arange(len(starts)), chunk_counts)
    offsets = arrays.concat_ranges(0, chunk_counts) * limit
    return (
        range_idx,
        starts[range_idx] + offsets,
        np.minimum(lengths[range_idx] - offsets, limit),
    )


def _find_anchor_runs(
    data: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    window: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Return the start, length, anchor and periodic flag of each run of windows sharing an anchor.

    A run is periodic if its anchor occurs again as the window slides. Only periodic runs can
    contain duplicates of their own windows.
    """
    base, stops = starts[0], starts + window_counts
    symbols = data[base : stops[-1] + window - 1].astype(np.int64) + 1
    hashes = _reduce_sliding_window(symbols, anchor_length, _combine_hashes)
    anchors = _reduce_sliding_window(hashes, window - anchor_length + 1, np.minimum)

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[starts - base] = is_boundary[stops - base] = True
    bounds = np.flatnonzero(is_boundary)
    recurrences = np.flatnonzero(
        (hashes[window - anchor_length :] == anchors) & ~is_boundary[:-1]
    )
    is_periodic = np.diff(recurrences.searchsorted(bounds)) > 0
    run_starts = bounds[:-1] + base
    in_range = run_starts < stops[starts.searchsorted(run_starts, "right") - 1]
    return (
        run_starts[in_range],
        np.diff(bounds)[in_range],
        anchors[bounds[:-1]][in_range],
        is_periodic[in_range],
    )


def _reduce_sliding_window(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * 0x2545F4914F6CDD1D
    combined += combined >> 29
    combined += right
    return combined


def _extract_piece_bytes(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Explode each segment into one row per candidate piece, including the piece's bytes."""
    data, offsets = arrays.flatten_bytes(segments["bytes"])
    row_idx = arrays.offsets_to_row_indices(arrays.get_list_offsets(segments["pieces"]))
    starts, lengths, shard_keys, is_salted = segments["pieces"].flatten().flatten()
    buffer_starts = (offsets[:-1] - segments["offset"].to_numpy())[
        row_idx
    ] + starts.to_numpy()
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(row_idx),
            "start": starts,
            "route": shard_keys,
            "salted": is_salted,
            "bytes": arrays.slice_binary(
                data, buffer_starts, buffer_starts + lengths.to_numpy()
            ),
        }
    )


def _find_repeats_in_shard(pieces: pa.Table, window: int) -> pa.Table:
    """Return a shard's duplicate spans, plus unresolved spans with their bytes for the next pass.

    Identical pieces are deduplicated first, so only the earliest enters the suffix array.
    """
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    encoded = pieces["bytes"].combine_chunks().cast(pa.binary()).dictionary_encode()
    is_first_piece = (
        np.diff(np.maximum.accumulate(encoded.indices.to_numpy()), prepend=-1) > 0
    )
    distinct = pieces.filter(is_first_piece)
    duplicates = pieces.filter(~is_first_piece)

    delimited = pc.binary_join_element_wise(encoded.dictionary, b"", _SEPARATOR)
    data, offsets = arrays.flatten_bytes(delimited)
    lengths = np.diff(offsets)
    run_lengths = np.column_stack(
        [lengths - window, np.full(len(lengths), window)]
    ).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    is_first_occurrence = _flag_first_occurrences(data, is_window_start, window)

    def mask_to_spans(mask: np.ndarray, with_bytes: bool) -> pa.Table:
        starts, stops = arrays.find_true_runs(mask)
        piece_idx = offsets.searchsorted(starts, "right") - 1
        stops = stops + window - 1
        shift = distinct["start"].to_numpy()[piece_idx] - offsets[piece_idx]
        content = arrays.slice_binary(data, starts, stops) if with_bytes else None
        return _build_spans_table(
            distinct["doc_id"].take(piece_idx), starts + shift, stops + shift, content
        )

    is_salted = np.repeat(distinct["salted"].to_numpy(), lengths)
    duplicate_starts = duplicates["start"].to_numpy()
    duplicate_stops = (
        duplicate_starts + pc.binary_length(duplicates["bytes"]).to_numpy()
    )
    return pa.concat_tables(
        [
            mask_to_spans(is_window_start & ~is_first_occurrence, with_bytes=False),
            mask_to_spans(is_first_occurrence & is_salted, with_bytes=True),
            _build_spans_table(
                duplicates["doc_id"], duplicate_starts, duplicate_stops, None
            ),
        ]
    )


def _flag_first_occurrences(
    data: np.ndarray, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Flag the first occurrence of each window, using a suffix array to group equal windows."""
    order = suffix_array(data)
    is_group_start = permuted_lcp_array(data, order) < window
    window_mask = is_window_start[order]
    group_ids = np.cumsum(is_group_start[order], dtype=np.int32)[window_mask]
    starts = order[window_mask]
    is_first = np.zeros(len(data), bool)
    is_first[
        np.minimum.reduceat(starts, np.flatnonzero(np.diff(group_ids, prepend=-1)))
    ] = True
    return is_first


def _build_spans_table(
    doc_ids: pa.ChunkedArray,
    starts: np.ndarray,
    stops: np.ndarray,
    undecided: pa.Array | None,
) -> pa.Table:
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
            "undecided": (
                pa.nulls(len(starts), pa.binary()) if undecided is None else undecided
            ),
        }
    )


def _remove_spans(texts: pa.RecordBatch, whole_characters: bool) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent spans and remove them from its bytes."""
    # Append a separator to each text so that spans cannot merge across documents.
    delimited = pc.binary_join_element_wise(
        texts["bytes"].cast(pa.binary()), b"", _SEPARATOR
    )
    data, offsets = arrays.flatten_bytes(delimited)
    base = offsets[
        arrays.offsets_to_row_indices(arrays.get_list_offsets(texts["spans"]))
    ]
    starts, stops = (
        base + field.to_numpy() for field in texts["spans"].flatten().flatten()
    )
    if whole_characters:
        for _ in range(3):
            starts -= (data[starts] >> 6 == 0b10) & (starts > base)
            stops += data[stops] >> 6 == 0b10
    coverage = np.zeros(len(data), np.int32)
    np.add.at(coverage, starts, np.int32(1))
    np.add.at(coverage, stops, np.int32(-1))
    drop_mask = np.cumsum(coverage, out=coverage) > 0

    starts, stops = arrays.find_true_runs(drop_mask)
    span_offsets = starts.searchsorted(offsets)
    base = offsets[arrays.offsets_to_row_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [(starts - base).astype(np.int32), (stops - base).astype(np.int32)],
        ["start", "stop"],
    )
    sizes = np.diff(offsets) - 1
    output_offsets = arrays.lengths_to_offsets(
        sizes - arrays.reduce_rows(stops - starts, span_offsets)
    )
    drop_mask[offsets[1:] - 1] = True
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": sizes,
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": arrays.slice_binary(
                data[~drop_mask], output_offsets[:-1], output_offsets[1:]
            ),
        }
    )
