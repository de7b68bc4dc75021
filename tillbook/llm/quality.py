"""Score document quality with a factorization machine (Rendle, 2010).

Each document is a sparse vector of hashed words, structural statistics and hashed metadata.
Every feature has a linear weight and a latent vector. Dot products of the latent vectors model
pairwise interactions: for example, heavy capitalization may signal low quality only in long texts.
The pairwise sum is computed in linear time as half of (square of sums - sum of squares).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, xxhash64

from tillbook.llm import arrays
from tillbook.llm.corpus import sanitize_utf8
from tillbook.llm.execution import make_text_udf
from tillbook.llm.learning import Adam, sigmoid, sum_by_row
from tillbook.llm.sampling import sample_labelled_documents
from tillbook.llm.words import Words

_NUM_BINS = 12
# Value of bin and metadata features, chosen so their combined weight is close to that of the words.
_INDICATOR_VALUE = 0.25
# The fraction of words matching each pattern is used as a text statistic.
_WORD_TYPE_PATTERNS = {
    "without letters": r"^\PL*$",
    "in capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}",
    "with a digit": r"\pN",
    "with a symbol": r"[^\pL\pM\pN.,'-]",
    "ending a sentence": r"[.?!]$",
}


@dataclass(frozen=True)
class QualitySettings:
    """Model hyperparameters and training limits.

    Training uses at most ``rows_per_label`` documents and ``bytes_per_label`` of text for each of
    the two labels. ``metadata`` maps names to SQL expressions over the document columns; each
    distinct value of an expression becomes a categorical feature.
    """

    metadata: Mapping[str, str] = field(default_factory=dict)
    hash_bits: int = 18
    rank: int = 4
    rows_per_label: int = 20_000
    bytes_per_label: int = 16 << 20
    steps: int = 600
    batch_rows: int = 64
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = arrays.concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            arrays.lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained factorization machine.

    Each row of ``table`` holds a feature's linear weight followed by its latent vector.
    """

    table: np.ndarray
    bias: np.ndarray
    settings: QualitySettings

    def score(self, text: Column | str) -> Column:
        """Predict the probability of high quality from a document's full ``text`` and metadata.

        Null text is treated as empty (no words, all statistics zero); null metadata is a separate
        category. Rows are scored independently, so duplicates are preserved. Columns not
        referenced in the settings are ignored.
        """
        score_udf = make_text_udf(self._score_texts, "double")
        return score_udf(sanitize_utf8(text), _hash_metadata(self.settings))

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and the sum of its latent vectors, weighted by feature value."""
        weighted = self.table.take(rows.features, axis=0) * rows.values[:, None]
        sums = arrays.reduce_rows(weighted, rows.offsets)
        sums_of_squares = arrays.reduce_rows(weighted**2, rows.offsets)
        interactions = 0.5 * (sums**2 - sums_of_squares)[:, 1:].sum(axis=1)
        return self.bias + sums[:, 0] + interactions, sums[:, 1:]

    def _score_texts(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        logits, _ = self.logits(
            _extract_features(texts, metadata, self.settings.hash_bits)
        )
        return pa.array(sigmoid(logits.astype(np.float64)))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on a bounded sample of documents with a ``label`` of 0 (low) or 1 (high quality).

    The inputs are joined on ``doc_id``. Null and other label values are ignored, and duplicate
    rows count once per occurrence. With no training examples, every document scores 0.5.
    """
    with_metadata = documents.select(
        "doc_id", "text", _hash_metadata(settings).alias("metadata")
    )
    sample = sample_labelled_documents(
        with_metadata, labels, settings.rows_per_label, settings.bytes_per_label
    )
    extract = partial(_extract_feature_lists, hash_bits=settings.hash_bits)
    entries = make_text_udf(extract, "array<struct<feature:int,value:float>>")(
        "text", "metadata"
    )
    examples = sample.select("doc_id", "label", entries.alias("entries")).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    feature_lists = examples["entries"].combine_chunks()
    features, values = (
        column.to_numpy() for column in feature_lists.flatten().flatten()
    )
    rows = SparseRows(features, values, arrays.get_list_offsets(feature_lists))
    return fit_factorization_machine(rows, examples["label"].to_numpy(), settings)


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, settings: QualitySettings
) -> QualityModel:
    """Fit the model by minimizing log loss over random mini-batches of ``rows``."""
    rng = np.random.default_rng(settings.seed)
    table = np.zeros((1 << settings.hash_bits, 1 + settings.rank), np.float32)
    model = QualityModel(table, np.zeros(1, np.float32), settings)
    if not len(labels):
        return model
    table[:, 1:] = rng.normal(0, 0.01, (len(table), settings.rank))
    # A large epsilon prevents overfitting to words seen only once or twice.
    optimizer = Adam({"table": table, "bias": model.bias}, epsilon=1e-3)
    for step in range(settings.steps):
        batch_indices = rng.integers(len(labels), size=settings.batch_rows)
        batch = rows.take(batch_indices)
        logits, factor_sums = model.logits(batch)
        d_logits = (
            (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        ).astype(np.float32)
        row_indices = arrays.offsets_to_row_indices(batch.offsets)
        values = batch.values[:, None]
        other_factor_sums = (
            factor_sums[row_indices] - table[batch.features, 1:] * values
        )
        d_table = (
            d_logits[row_indices, None]
            * values
            * np.hstack([np.ones_like(values), other_factor_sums])
        )
        gradients = {
            "table": sum_by_row(batch.features, d_table),
            "bias": d_logits.sum(),
        }
        optimizer.step(gradients, settings.learning_rate * (1 - step / settings.steps))
    return model


def _hash_metadata(settings: QualitySettings) -> Column:
    hashes = [
        xxhash64(lit(name), expr(expression).cast("string"))
        for name, expression in settings.metadata.items()
    ]
    return array(*hashes).cast("array<long>")


def _extract_feature_lists(
    texts: pa.Array, metadata: pa.Array, hash_bits: int
) -> pa.Array:
    rows = _extract_features(texts, metadata, hash_bits)
    entries = pa.StructArray.from_arrays(
        [rows.features, rows.values], ["feature", "value"]
    )
    return arrays.to_list_array(entries, rows.offsets)


def _extract_features(
    texts: pa.Array, metadata: pa.Array, hash_bits: int
) -> SparseRows:
    """Build sparse feature vectors from words, text statistics and metadata.

    Words hash into the upper half of the feature space and metadata into the quarter below it.
    Word values are L2-normalized per text. Each statistic adds a numeric feature and a one-hot bin.
    """
    raw_words = Words.between_spaces(texts)
    words = raw_words.normalized()
    terms, counts, offsets = words.bags(words.buckets(hash_bits - 1))
    word_values = np.sqrt(
        counts / np.diff(words.offsets)[arrays.offsets_to_row_indices(offsets)]
    )

    statistics = np.sqrt(_compute_text_statistics(texts, raw_words))
    stat_indices = np.broadcast_to(
        np.arange(statistics.shape[1]) * (_NUM_BINS + 2), statistics.shape
    )
    metadata_hashes = metadata.flatten().to_numpy().reshape(len(texts), -1)
    quarter_size = 1 << (hash_bits - 2)
    fixed_indices = np.hstack(
        [
            stat_indices,
            stat_indices + 1 + np.floor(statistics * _NUM_BINS),
            quarter_size + metadata_hashes % quarter_size,
        ]
    )
    indicators = np.full(
        (len(texts), statistics.shape[1] + metadata_hashes.shape[1]), _INDICATOR_VALUE
    )
    fixed_values = np.hstack([statistics, indicators])

    insert_positions = np.repeat(offsets[:-1], fixed_indices.shape[1])
    return SparseRows(
        np.insert(terms + 2 * quarter_size, insert_positions, fixed_indices.ravel()),
        np.insert(word_values, insert_positions, fixed_values.ravel()).astype(
            np.float32
        ),
        offsets + np.arange(len(offsets)) * fixed_indices.shape[1],
    )


def _compute_text_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute length, word type, line and repetition statistics in [0, 1] for each text."""
    word_counts = np.diff(words.offsets)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return arrays.reduce_rows(
            word_values.astype(np.float32), words.offsets
        ) / np.maximum(word_counts, 1)

    def mean_from_vocab(vocab_values: pa.Array) -> np.ndarray:
        return mean_per_text(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    line_counts = np.diff(lines.offsets)
    distinct_line_counts = np.diff(lines.bags(np.arange(len(lines.vocabulary)))[2])
    _, term_counts, term_offsets = words.bags(np.arange(len(words.vocabulary)))
    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[words.offsets[:-1][word_counts > 0]] = False
    word_type_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_TYPE_PATTERNS.values()
    )
    columns = [
        np.log2(1 + word_counts) / 20,
        mean_from_vocab(pc.utf8_length(words.vocabulary)) / 16,
        line_counts / np.maximum(word_counts, 1),
        (line_counts - distinct_line_counts) / np.maximum(line_counts, 1),
        np.diff(term_offsets) / np.maximum(word_counts, 1),
        arrays.reduce_rows(term_counts, term_offsets, np.maximum)
        / np.maximum(word_counts, 1),
        mean_per_text(repeats_previous),
        *map(mean_from_vocab, word_type_masks),
    ]
    return np.column_stack(columns).clip(0, 1)
