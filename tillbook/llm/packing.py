"""Pack lexically related documents into training sequences.

Each sequence starts with a seed document. The seed's top unused BM25 neighbours from the whole
corpus are appended until the sequence is full, and the remainder of the last one seeds a later
sequence. Once the unused documents cannot fill a sequence, pending remainders also become
candidates, so only the final sequence can have padding.

Seeds query the index in batches and are then packed sequentially in one process, which stores a few
numbers per document and no text. A seed whose results were consumed by earlier seeds searches
again, so it always gets the best remaining neighbours. The cost is O(seeds * documents).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
)

from tillbook.llm import arrays
from tillbook.llm.bm25 import TEXT_BATCH_BYTES, Bm25Index
from tillbook.llm.corpus import deduplicate_documents, sanitize_utf8
from tillbook.llm.execution import map_slices
from tillbook.llm.token_ids import get_shared_encoder
from tillbook.llm.words import Words

_RUN_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("start", "i8"),
        ("length", "i8"),
        ("position", "i8"),
        ("relevance", "f8"),
    ]
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "relevance double, token_ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing ``window``-token sequences. Documents end with ``end_of_document``.

    ``saturation`` and ``length_weight`` are BM25's k1 and b. Terms are counted by a hash of
    ``frequency_bits`` bits. ``shard_bytes`` is the text size per index shard, which bounds memory
    without affecting the result. ``seeds_at_once`` is the seed batch size per index pass; it
    affects the order in which seeds are processed, but not which documents they can retrieve.
    """

    window: int = 2048
    end_of_document: int = 1
    shard_bytes: int = 8 << 20
    saturation: float = 1.2
    length_weight: float = 0.75
    frequency_bits: int = 20
    seeds_at_once: int = 1024


class _SequenceLayout:
    """Tracks the position of each run of document tokens in the concatenation of all sequences."""

    def __init__(self, index: Bm25Index, window: int):
        self._index = index
        self._window = window
        self._position = 0
        self._runs = []
        self.left = index.tokens.copy()
        self.unused = np.ones(len(index.tokens), bool)
        self.tokens_left = int(self.left.sum())

    def fill(self, seed: int, neighbours: np.ndarray, scores: np.ndarray) -> int | None:
        """Fill the seed's sequence and return the index of its last document.

        Returns None without placing anything if the unused neighbours have too few tokens.
        """
        is_available = self.unused[neighbours] & (neighbours != seed)
        neighbours = neighbours[is_available]
        scores = scores[is_available]
        tokens_needed = min(
            -self.left[seed] % self._window, self.tokens_left - self.left[seed]
        )
        if self.left[neighbours].sum() < tokens_needed:
            return None
        self._place(last_doc := seed, self.left[seed], 0.0)
        for doc_idx, score in zip(neighbours, scores):
            if tokens_needed <= 0:
                break
            length = (
                self.left[doc_idx]
                - max(self.left[doc_idx] - tokens_needed, 0) % self._window
            )
            self._place(last_doc := int(doc_idx), length, score)
            tokens_needed -= length
        return last_doc

    def take_runs(self) -> np.ndarray:
        """Return and clear the runs placed since the last call."""
        runs, self._runs = self._runs, []
        return np.array(runs, _RUN_DTYPE)

    def _place(self, doc_idx: int, length: int, relevance: float) -> None:
        start = self._index.tokens[doc_idx] - self.left[doc_idx]
        self._runs.append(
            (self._index.doc_ids[doc_idx], start, length, self._position, relevance)
        )
        self.unused[doc_idx] = False
        self.left[doc_idx] -= length
        self.tokens_left -= length
        self._position += length


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_file: str,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Split documents into pieces that fill sequences, with every token in exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id`` and ``offset`` within that sequence, ``relevance`` to the seed
    (null for a seed) and ``token_ids`` as little-endian 32-bit integers. ``tokenizer_file`` is a
    ``tokenizers`` JSON file on the driver. Ties between neighbours go to the smaller id.

    Null text is treated as empty and produces only the end-of-document token. Long texts span
    multiple sequences. Rows with a null id are dropped, duplicate ids keep the maximum text, and
    other columns are ignored. Empty input produces an empty result.
    """
    if settings.window < 1:
        raise ValueError("window must be positive")
    if settings.seeds_at_once < 1:
        raise ValueError("seeds_at_once must be positive")
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = deduplicate_documents(documents).withColumn("text", sanitize_utf8("text"))
    index = Bm25Index(
        texts,
        partial(_count_tokens, tokenizer=tokenizer),
        settings.shard_bytes,
        settings.saturation,
        settings.length_weight,
        settings.frequency_bits,
    )
    if not len(index.doc_ids):
        return texts.sparkSession.createDataFrame([], _PIECES_SCHEMA)
    runs = _runs_to_dataframe(texts.sparkSession, list(_lay_out(index, settings)))
    texts_with_runs = texts.join(runs, "doc_id")
    encode_and_split = partial(
        _encode_and_split_runs, tokenizer=tokenizer, settings=settings
    )
    return map_slices(
        texts_with_runs, "text", encode_and_split, _PIECES_SCHEMA, TEXT_BATCH_BYTES
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``length``, ordered ``doc_ids``, ``token_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            token_ids.alias("token_ids"),
        )
    )


def _count_tokens(texts: pa.Array, words: Words, tokenizer: str) -> np.ndarray:
    return get_shared_encoder(tokenizer).count(texts, words) + 1


def _lay_out(index: Bm25Index, settings: PackingSettings) -> Iterator[np.ndarray]:
    """Yield the runs placed by each index pass until all tokens are assigned to sequences."""
    layout = _SequenceLayout(index, settings.window)
    pending = []
    top_k = settings.seeds_at_once
    while layout.tokens_left:
        if layout.left[layout.unused].sum() < settings.window:
            layout.unused[pending], pending = True, []
        index.keep_only(np.flatnonzero(layout.left))
        candidates = np.flatnonzero(layout.unused)
        batch_size = max(1, settings.seeds_at_once**2 // top_k)
        remainders = pending[:batch_size]
        pending = pending[batch_size:]
        new_seeds = candidates[: batch_size - len(remainders)].tolist()
        seeds = sorted(remainders + new_seeds)
        hits_by_seed = dict(
            zip(seeds, zip(*index.search(np.array(seeds), candidates, top_k)))
        )

        for i, seed in enumerate(remainders + new_seeds):
            if i >= len(remainders) and not layout.unused[seed]:
                continue
            while layout.left[seed] and seed in hits_by_seed:
                if (last_doc := layout.fill(seed, *hits_by_seed[seed])) is None:
                    break
                seed = last_doc
            if layout.left[seed] and not layout.unused[seed]:
                pending.append(seed)
        if len(runs := layout.take_runs()):
            yield runs
        else:
            # Too few results to fill a sequence: retry with fewer seeds and more results per seed.
            top_k *= 2


def _runs_to_dataframe(spark: SparkSession, runs: list[np.ndarray]) -> DataFrame:
    """Build a DataFrame with one row per ``doc_id`` and its ``runs``.

    Runs are sent as Arrow lists and only exploded into rows on the executors. Using an RDD would
    start a second pool of long-lived Python workers.
    """
    all_runs = np.concatenate(runs)
    offsets = arrays.lengths_to_offsets(list(map(len, runs)))
    structs = pa.record_batch(
        {name: all_runs[name] for name in _RUN_DTYPE.names}
    ).to_struct_array()
    passes_df = spark.createDataFrame(
        pa.table({"runs": arrays.to_list_array(structs, offsets)})
    )
    runs_agg = collect_list(struct(*_RUN_DTYPE.names[1:])).alias("runs")
    return passes_df.select(inline("runs")).groupBy("doc_id").agg(runs_agg)


def _encode_and_split_runs(
    placed: pa.RecordBatch, tokenizer: str, settings: PackingSettings
) -> pa.RecordBatch:
    """Tokenize the texts and split their runs at sequence boundaries."""
    texts, window = placed["text"], settings.window
    ids, offsets = get_shared_encoder(tokenizer).encode(
        texts, Words.between_spaces(texts)
    )
    ids = np.insert(ids, offsets[1:], settings.end_of_document).astype(
        "<u4", copy=False
    )
    offsets = offsets + np.arange(len(offsets))

    start, length, position, relevance = map(
        np.asarray, placed["runs"].flatten().flatten()
    )
    pieces_per_run = (position + length - 1) // window - position // window + 1
    run_idx = np.repeat(np.arange(len(pieces_per_run)), pieces_per_run)
    sequence_id = arrays.concat_ranges(position // window, pieces_per_run)
    global_start = np.maximum(position[run_idx], sequence_id * window)
    length = (
        np.minimum((position + length)[run_idx], (sequence_id + 1) * window)
        - global_start
    )
    start = (start - position)[run_idx] + global_start
    doc_idx = arrays.offsets_to_row_indices(arrays.get_list_offsets(placed["runs"]))[
        run_idx
    ]
    pieces = (
        ids[i : i + size].tobytes() for i, size in zip(offsets[doc_idx] + start, length)
    )
    return pa.record_batch(
        {
            "doc_id": placed["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": np.diff(offsets)[doc_idx],
            "sequence_id": sequence_id,
            "offset": global_start % window,
            "relevance": pa.array(relevance[run_idx], mask=global_start % window == 0),
            "token_ids": pa.array(pieces, pa.binary()),
        }
    )
