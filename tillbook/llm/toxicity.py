"""Score toxicity with a recurrent network applied to overlapping windows of each text.

Each word has two embeddings: a hashed word embedding, and pooled character n-gram embeddings that
generalise to unseen spellings. A text's score is the maximum over its windows, so a short insult
is not diluted by a long document.

Labels are per document, not per window (multiple-instance learning). Training first assigns every
window its document's label. Later passes use only each document's highest-scoring windows: the
likely positives in toxic documents, and the hard negatives in clean ones.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillbook.llm import arrays
from tillbook.llm.corpus import sanitize_utf8
from tillbook.llm.execution import make_text_udf
from tillbook.llm.learning import Adam, Gradient, sigmoid, sum_by_row
from tillbook.llm.recurrent import ForwardPass, init_weights
from tillbook.llm.sampling import sample_labelled_documents
from tillbook.llm.words import Words, character_ngrams

_SHORTEST_NGRAM, _LONGEST_NGRAM = 3, 5
_WINDOW_BATCH_SIZE = 512
_WORD_BATCH_SIZE = 8192


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters and training limits.

    Training uses at most ``rows_per_label`` documents and ``bytes_per_label`` bytes of text for
    each of the two labels. Windows contain ``window`` words and start every ``stride`` words.
    """

    window: int = 32
    stride: int = 24
    hash_bits: int = 18
    word_features: int = 4
    character_features: int = 8
    units: int = 12
    rows_per_label: int = 10_000
    bytes_per_label: int = 6 << 20
    passes: int = 4
    steps_per_pass: int = 120
    windows_per_label: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class _Windows:
    """A batch of texts as hashed words, split into sliding windows that cover every word."""

    def __init__(self, texts: pa.Array, settings: ToxicitySettings):
        self.words = words = Words.between_spaces(texts).normalized()
        self.word_rows = words.buckets(settings.hash_bits)
        ngrams_by_order = character_ngrams(words.vocabulary, _LONGEST_NGRAM)
        self._ngrams = [
            ((hashes >> np.uint64(64 - settings.hash_bits)).astype(np.int32), offsets)
            for hashes, offsets in islice(ngrams_by_order, _SHORTEST_NGRAM - 1, None)
        ]
        lengths = np.diff(words.offsets)
        max_starts = np.maximum(lengths - settings.window, 0)
        counts = (lengths > 0) - (-max_starts // settings.stride)
        self.offsets = arrays.lengths_to_offsets(counts)
        self.text = arrays.offsets_to_row_indices(self.offsets)
        relative_starts = np.minimum(
            arrays.concat_ranges(0, counts) * settings.stride, max_starts[self.text]
        )
        self._starts = words.offsets[self.text] + relative_starts
        self._steps = np.arange(settings.window)[:, None]

    def codes(self, window_idx: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word codes and a mask that is False for padding, both shaped (step, window)."""
        positions = self._starts[window_idx] + self._steps
        mask = positions < self.words.offsets[self.text[window_idx] + 1]
        return self.words.codes[positions * mask], mask

    def ngram_rows(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the words' n-gram embedding indices and per-word offsets for each n-gram order."""
        counts = [offsets[codes + 1] - offsets[codes] for _, offsets in self._ngrams]
        return [
            (
                rows[arrays.concat_ranges(offsets[codes], count)],
                arrays.lengths_to_offsets(count),
            )
            for (rows, offsets), count in zip(self._ngrams, counts)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier whose size depends only on its settings."""

    weights: dict[str, np.ndarray]
    settings: ToxicitySettings

    def score(self, text: Column | str) -> Column:
        """Return the maximum toxicity probability over all windows of ``text``.

        Null text and text with no letters or digits score 0. Long texts are never truncated.
        Rows are scored independently, so duplicates are preserved and other columns are ignored.
        """
        return make_text_udf(self._score_texts, "double")(sanitize_utf8(text))

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        windows = _Windows(texts, self.settings)
        scores = sigmoid(self._window_logits(windows).astype(np.float64))
        return pa.array(arrays.reduce_rows(scores, windows.offsets, np.maximum))

    def _window_logits(self, windows: _Windows) -> np.ndarray:
        vocabulary = np.arange(len(windows.word_rows))
        word_batches = np.array_split(
            vocabulary, len(vocabulary) // _WORD_BATCH_SIZE + 1
        )
        embeddings = np.concatenate(
            [self._word_vectors(windows, batch) for batch in word_batches]
        )
        logits = np.empty(len(windows.text), np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            codes, mask = windows.codes(batch)
            inputs = embeddings.take(codes, axis=0) * mask[..., None]
            logits[batch] = ForwardPass(self.weights, inputs, mask).logits
        return logits

    def _word_vectors(self, windows: _Windows, codes: np.ndarray) -> np.ndarray:
        char_embeddings = sum(
            arrays.reduce_rows(self.weights["characters"].take(rows, axis=0), offsets)
            for rows, offsets in windows.ngram_rows(codes)
        )
        return np.hstack(
            [self.weights["words"][windows.word_rows[codes]], char_embeddings]
        )

    def _gradients(
        self, windows: _Windows, batch_idx: np.ndarray, labels: np.ndarray
    ) -> dict[str, Gradient]:
        """Compute the gradients of the mean log loss over the windows in ``batch_idx``."""
        codes, mask = windows.codes(batch_idx)
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        inputs = self._word_vectors(windows, unique_codes)[inverse] * mask[..., None]
        forward = ForwardPass(self.weights, inputs, mask)
        gradients, d_inputs = forward.backward(
            (sigmoid(forward.logits) - labels) / len(labels)
        )

        unique_codes, d_embeddings = sum_by_row(codes[mask], d_inputs[mask])
        d_words, d_chars = np.hsplit(d_embeddings, [self.settings.word_features])
        ngrams = windows.ngram_rows(unique_codes)
        rows = np.concatenate([rows for rows, _ in ngrams])
        word_idx = np.concatenate(
            [arrays.offsets_to_row_indices(offsets) for _, offsets in ngrams]
        )
        return gradients | {
            "words": sum_by_row(windows.word_rows[unique_codes], d_words),
            "characters": sum_by_row(rows, d_chars[word_idx]),
        }


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on the ``text`` of a bounded sample of documents with a ``label`` of 0 or 1.

    The tables are joined on ``doc_id``. Null or non-binary labels and other columns are ignored,
    and texts are deduplicated per label. With no toxic examples, including on empty input, the
    model classifies everything as non-toxic.
    """
    if not 0 < settings.stride <= settings.window:
        raise ValueError("stride must be from 1 to window, or words would be skipped")
    texts = documents.select("doc_id", "text")
    sample = sample_labelled_documents(
        texts, labels, settings.rows_per_label, settings.bytes_per_label
    )
    examples = (
        sample.select("text", "label")
        .toArrow()
        .group_by(["text", "label"])
        .aggregate([])
    )
    examples = examples.sort_by([("text", "ascending"), ("label", "ascending")])
    return _fit(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), settings
    )


def _fit(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    rng = np.random.default_rng(settings.seed)
    num_features = settings.word_features + settings.character_features
    weights = init_weights(num_features, settings.units, rng) | {
        "words": np.zeros(
            (1 << settings.hash_bits, settings.word_features), np.float32
        ),
        "characters": np.zeros(
            (1 << settings.hash_bits, settings.character_features), np.float32
        ),
    }
    weights["bias"] -= 1
    model = ToxicityModel(weights, settings)
    windows = _Windows(texts, settings)
    window_labels = labels[windows.text].astype(np.float32)
    if not window_labels.any():
        return model

    # A large epsilon prevents overfitting to words that occur only once or twice.
    optimiser = Adam(weights, epsilon=1e-3)
    is_eligible = np.ones(len(window_labels), bool)
    for pass_idx in range(settings.passes):
        if pass_idx:
            is_eligible = _max_logit_mask(model._window_logits(windows), windows)
        pools = [
            np.flatnonzero(is_eligible & (window_labels == label)) for label in (0, 1)
        ]
        for _ in range(settings.steps_per_pass):
            samples = [
                rng.choice(pool, settings.windows_per_label)
                for pool in pools
                if len(pool)
            ]
            batch_idx = np.concatenate(samples)
            gradients = model._gradients(windows, batch_idx, window_labels[batch_idx])
            optimiser.step(
                gradients, settings.learning_rate * (1 - pass_idx / settings.passes)
            )
    return model


def _max_logit_mask(logits: np.ndarray, windows: _Windows) -> np.ndarray:
    return (
        logits == arrays.reduce_rows(logits, windows.offsets, np.maximum)[windows.text]
    )
