"""Word-based language identification with character n-gram backoff for unknown words.

Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
(OOV) word gets the mean score of its longest n-grams seen in any language, backing off to single
characters. A language that lacks a known feature gets a fixed penalty. A text's score is the mean
over its words, so all words have equal weight regardless of length.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tillbook.llm import arrays
from tillbook.llm.corpus import sanitize_utf8
from tillbook.llm.execution import map_slices, make_text_udf
from tillbook.llm.sampling import bounded_sample
from tillbook.llm.words import NOT_LETTERS, Words, character_ngrams

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_WORD_LEVEL = 0


@dataclass(frozen=True)
class _Frequencies:
    """Sparse per-language frequencies of words, or of n-grams of one length, sorted by hash.

    A gain is the log frequency minus the penalty, so a language lacking a feature needs no entry.
    """

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of_counts(cls, counts: pa.Table) -> "_Frequencies":
        """Build the frequency table from feature counts.

        The penalty frequency is a tenth of that of a single occurrence in the largest language.
        """
        counts = counts.sort_by([("feature", "ascending"), ("language", "ascending")])
        languages = counts["language"].to_numpy()
        occurrences = counts["count"].to_numpy()
        totals = np.bincount(languages, occurrences)
        gains = np.log(occurrences / totals[languages] * 10 * totals.max(initial=1))
        return cls(counts["feature"].to_numpy(), languages, gains.astype(np.float32))

    def score(
        self, hashes: np.ndarray, offsets: np.ndarray, languages: int
    ) -> np.ndarray:
        """Return the mean gain of the known features in each row of ``hashes``, per language."""
        unique_hashes, codes = np.unique(hashes.view(np.int64), return_inverse=True)
        starts = self.features.searchsorted(unique_hashes)[codes]
        matches = self.features.searchsorted(unique_hashes, "right")[codes] - starts
        entries = arrays.concat_ranges(starts, matches)
        bins = (
            np.repeat(arrays.offsets_to_row_indices(offsets), matches) * languages
            + self.languages[entries]
        )
        sums = np.bincount(bins, self.gains[entries], (len(offsets) - 1) * languages)
        known_counts = arrays.reduce_rows(np.sign(matches), offsets)
        return sums.reshape(-1, languages) / np.maximum(known_counts, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Trained model with ``languages`` sorted by name. Level 0 holds words; level n, n-grams."""

    languages: list[str]
    levels: list[_Frequencies]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang`` for the whole ``text`` and its ``score``.

        The score, from 0 to 1, is that language's probability for an average word times the
        fraction of words with any known feature. Ties are broken by language name. Returns ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages. Rows
        are scored independently, so duplicates are preserved and other columns are ignored.
        """
        return make_text_udf(self._identify, "struct<lang:string,score:double>")(
            sanitize_utf8(text)
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        best = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        if self.languages:
            words = _words(texts)
            gains = self._word_gains(words)
            columns = [gains.any(axis=1).astype(np.float64), *gains.T]
            sums = [
                arrays.reduce_rows(column[words.codes], words.offsets)
                for column in columns
            ]
            means = np.stack(sums) / np.maximum(np.diff(words.offsets), 1)
            coverage, means = means[0], means[1:]
            best = means.argmax(axis=0)
            score = coverage / np.exp(means - means.max(0)).sum(0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        lang = labels.take(np.where(has_letter, best, len(self.languages)))
        return pa.StructArray.from_arrays([lang, score * has_letter], ["lang", "score"])

    def _word_gains(self, words: Words) -> np.ndarray:
        """Score each distinct word at the first backoff level with a matching feature."""
        num_languages = len(self.languages)
        word_offsets = np.arange(len(words.vocabulary) + 1)
        gains = self.levels[_WORD_LEVEL].score(
            words.hashes(), word_offsets, num_languages
        )
        oov_indices = np.flatnonzero(~gains.any(axis=1))
        ngrams = character_ngrams(
            words.vocabulary.take(oov_indices), len(self.levels) - 1
        )
        unscored = np.arange(len(oov_indices))
        for level, (hashes, offsets) in reversed(list(zip(self.levels[1:], ngrams))):
            counts = np.diff(offsets)[unscored]
            oov_hashes = hashes[arrays.concat_ranges(offsets[unscored], counts)]
            level_gains = level.score(
                oov_hashes, arrays.lengths_to_offsets(counts), num_languages
            )
            gains[oov_indices[unscored]] = level_gains
            unscored = unscored[~level_gains.any(axis=1)]
        return gains


def train_language_model(
    documents: DataFrame, longest_ngram: int = 5, training_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model on word and n-gram counts from sampled documents with ``text`` and ``lang``.

    The sample contains whole texts totalling at most ``training_bytes``, split equally across
    languages. This bounds the model size, since no features are pruned. Rows with a null in either
    column are dropped, other columns are ignored, and rows are not deduplicated.
    Empty input produces a model with no languages.
    """
    labelled = documents.dropna(subset=["text", "lang"]).select(
        "doc_id", sanitize_utf8("text").alias("text"), col("lang").alias("label")
    )
    label_rows = (
        labelled.select("label").distinct().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    languages = [row.label for row in label_rows]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    sample = bounded_sample(
        labelled,
        "doc_id",
        training_bytes // max(len(languages), 1),
        octet_length("text") + 1,
    )
    count_fn = partial(
        _count_features, languages=languages, longest_ngram=longest_ngram
    )
    counts = (
        map_slices(
            sample,
            "text",
            count_fn,
            "level byte, language short, feature long, count long",
        )
        .groupBy("level", "language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    levels = (
        counts.filter(pc.field("level") == level) for level in range(longest_ngram + 1)
    )
    return LanguageModel(languages, [_Frequencies.of_counts(level) for level in levels])


def _words(texts: pa.Array) -> Words:
    return Words.between_spaces(texts).normalized(NOT_LETTERS)


def _count_features(
    rows: pa.RecordBatch, languages: list[str], longest_ngram: int
) -> pa.RecordBatch:
    """Count word and n-gram occurrences per language in a batch."""
    batches = []
    for label in rows["label"].unique().to_pylist():
        words = _words(rows["text"].filter(pc.equal(rows["label"], label)))
        word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        word_features = words.hashes(), np.arange(len(words.vocabulary) + 1)
        levels = [word_features, *character_ngrams(words.vocabulary, longest_ngram)]
        for level, (hashes, offsets) in enumerate(levels):
            features, codes = np.unique(hashes.view(np.int64), return_inverse=True)
            counts = np.bincount(
                codes, np.repeat(word_counts, np.diff(offsets))
            ).astype(np.int64)
            nonzero = np.flatnonzero(counts)
            columns = {
                "level": np.full(len(nonzero), level, np.int8),
                "language": np.full(len(nonzero), languages.index(label), np.int16),
                "feature": features[nonzero],
                "count": counts[nonzero],
            }
            batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)
