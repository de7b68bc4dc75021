"""Dictionary-encoded tokens for a batch of texts, so each distinct word is processed once."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    split_by_bytes,
    get_list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    flatten_bytes,
    reduce_rows,
    mix64,
)

NOT_LETTERS = r"[^\pL\pM]+"
NOT_LETTERS_OR_DIGITS = r"[^\pL\pM\pN]+"
_HASH_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, token_lists: pa.Array) -> "Words":
        """Dictionary-encode lists of tokens, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = get_list_offsets(token_lists)
        empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - empty_idx.searchsorted(offsets),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalizing. Null texts yield no tokens."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    def normalized(self, separators: str = NOT_LETTERS_OR_DIGITS) -> "Words":
        """Lowercase the tokens and split them further on the ``separators`` regex."""
        subtokens = Words.of_lists(
            pc.split_pattern_regex(pc.utf8_lower(self.vocabulary), separators)
        )
        return Words(
            subtokens.vocabulary, *self.expand(subtokens.codes, subtokens.offsets)
        )

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each token to its row of ``values``; return the flat values and per-text offsets."""
        offsets = offsets.astype(np.int32)
        counts = np.diff(offsets).take(self.codes)
        starts = np.zeros(len(counts) + 1, np.int32)
        np.cumsum(counts, out=starts[1:])
        indices = np.repeat(offsets.take(self.codes) - starts[:-1], counts)
        indices += np.arange(len(indices), dtype=np.int32)
        return values[indices], starts[self.offsets].astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across processes."""
        hashes = np.empty(len(self.vocabulary), np.uint64)
        for chunk in split_by_bytes(self.vocabulary, _HASH_BATCH_SIZE):
            data, offsets = flatten_bytes(self.vocabulary[chunk])
            hashes[chunk] = reduce_rows(
                mix64((concat_ranges(1, np.diff(offsets)) << 8) | data), offsets
            )
        return hashes

    def buckets(self, bits: int) -> np.ndarray:
        """Hash each vocabulary entry into one of ``2**bits`` buckets."""
        return (self.hashes() >> np.uint64(64 - bits)).astype(np.int32)

    def bags(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as distinct term IDs, counts and offsets.

        ``term_ids`` holds one term ID per vocabulary entry.
        """
        keys = (offsets_to_row_indices(self.offsets) << 32) | term_ids[self.codes]
        keys, counts = np.unique(keys, return_counts=True)
        offsets = keys.searchsorted(np.arange(len(self.offsets)) << 32)
        return keys.astype(np.int32), counts, offsets


def character_ngrams(
    words: pa.Array, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield character n-gram hashes and per-word offsets for n = 1 to ``max_n``.

    For n >= 2, words are padded with a space at both ends to distinguish prefixes and suffixes.
    """
    padded = "".join(f" {word} " for word in words.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    starts = lengths_to_offsets(lengths)[:-1]
    hashes = mix64(code_points)
    yield hashes[concat_ranges(starts + 1, lengths - 2)], lengths_to_offsets(
        lengths - 2
    )
    for n in range(2, max_n + 1):
        hashes = mix64(hashes[:-1] + code_points[n - 1 :])
        counts = np.maximum(lengths - n + 1, 0)
        yield hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)
