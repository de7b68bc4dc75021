"""Convert texts to token ids with a public tokenizer, encoding each distinct word only once."""

import os
import re
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm import arrays
from tillbook.llm.execution import kept_for_task
from tillbook.llm.words import Words

_WORD_CACHE_SIZE = 1_000_000
# A tokenizer is assumed to drop whitespace if it encodes this identically whole and word by word.
_SPACING_PROBE = " It's 12\tnaïve  words,\r\nsplit\x0bin\x0c6 ways .\n\n"
# Latin letters. No two of them combine under Unicode normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180)))).replace("İ", "")
_LETTER_RUN = re.compile(f"[{_LETTERS}]+")
# Letters followed by optional ASCII punctuation.
_PLAIN_WORD = rf"[{_LETTERS}]*[!-/:-@\[-`{{-~]*"
_LETTER_PROBES = (_LETTERS, _LETTERS[::-1], "Word")
_ENDING_PROBES = (*string.punctuation, string.punctuation)


class _WordCache:
    """Bounded cache of token ids per word, indexed by hash and verified by byte comparison."""

    def __init__(self):
        # A sentinel entry (the empty word with the maximum hash) keeps every search in bounds.
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def look_up(self, words: Words, encode: Callable[[str], list[int]]) -> pa.Array:
        """Return the token ids of each vocabulary entry, calling ``encode`` on cache misses."""
        hashes = words.hashes()
        hash_order = hashes.argsort()
        slots = self._hashes.searchsorted(hashes[hash_order])
        cache_idx = np.empty(len(hashes), np.int32)
        cache_idx[hash_order] = self._places[slots]
        is_new = np.asarray(pc.not_equal(self._words.take(cache_idx), words.vocabulary))
        new_words = words.vocabulary.filter(is_new)
        cache_idx[is_new] = len(self._words) + np.arange(len(new_words))

        all_ids = pa.concat_arrays(
            [self._ids, arrays.to_list_array(*_encode_each(new_words, encode))]
        )
        if len(all_ids) <= _WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), all_ids
            slots = slots[is_new[hash_order]]
            new_idx = hash_order[is_new[hash_order]]
            self._hashes = np.insert(self._hashes, slots, hashes[new_idx])
            self._places = np.insert(self._places, slots, cache_idx[new_idx])
        return all_ids.take(cache_idx)


class TokenEncoder:
    """Batch encoder that returns the same ids as ``tokenizers``, without adding special tokens.

    It has three fast paths, each enabled only if a probe shows that the tokenizer supports it. If
    the tokenizer drops whitespace, texts are encoded word by word through a bounded cache. If it
    also ignores case and splits off punctuation, "Word," is looked up as "word" and ",". If it
    normalises runs of letters per character without splitting them, they go directly to its model.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, so the tokenizer must not start a thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token_id for word in _SPACING_PROBE.split() for token_id in self._ids(word)
        ]
        self._word_ids = (
            self._word_encoder() if per_word_ids == self._ids(_SPACING_PROBE) else None
        )
        probes = [*_LETTER_PROBES, *(f"Word{suffix}" for suffix in _ENDING_PROBES)]
        normalized = _normalize_words(pa.array(probes)).to_pylist()
        ids_match = list(map(self._ids, probes)) == list(map(self._ids, normalized))
        self._folds = ids_match and not self._has_plain_added_token()
        self._memory = _WordCache()

    def encode(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. ``words`` is ``texts`` split on spaces."""
        if self._word_ids is None:
            return _encode_each(texts, self._ids)
        return words.expand(*self._vocabulary_ids(words))

    def count(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Count the ids that :meth:`encode` returns per text, without materialising them all."""
        if self._word_ids is None:
            return np.diff(self.encode(texts, words)[1])
        tokens_per_word = np.diff(self._vocabulary_ids(words)[1])
        return arrays.reduce_rows(tokens_per_word[words.codes], words.offsets)

    def _vocabulary_ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        vocabulary = words.vocabulary.cast(pa.string())
        parts = Words.between_spaces(
            _normalize_words(vocabulary) if self._folds else vocabulary
        )
        part_ids = self._memory.look_up(parts, self._word_ids)
        return parts.expand(
            part_ids.flatten().to_numpy(), arrays.get_list_offsets(part_ids)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _has_plain_added_token(self) -> bool:
        """Check if an added token, which bypasses the model, could occur inside a plain word."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return any(re.fullmatch(_PLAIN_WORD, token.content) for token in added_tokens)

    def _word_encoder(self) -> Callable[[str], list[int]]:
        """Build a word encoder that bypasses the normalizer and pre-tokenizer where possible."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not (normalizer and pre_tokenizer) or self._has_plain_added_token():
            return self._ids
        pre_tokenized = (
            pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(char))
            for char in _LETTERS
        )
        char_map = {
            ord(char): "".join(dict(parts))
            for char, parts in zip(_LETTERS, pre_tokenized)
        }
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if not _LETTER_RUN.fullmatch(word):
                return self._ids(word)
            return [token.id for token in tokenize(word.translate(char_map))]

        ids_match = all(
            encode_word(probe) == self._ids(probe) for probe in _LETTER_PROBES
        )
        return encode_word if ids_match else self._ids


def get_shared_encoder(tokenizer_json: str) -> TokenEncoder:
    """Return the encoder for ``tokenizer_json``, cached across all batches of the current task."""
    return kept_for_task(TokenEncoder, tokenizer_json)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and insert a space before their trailing punctuation."""
    letters = pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation))
    normalized = pc.binary_join_element_wise(
        letters, pc.utf8_ltrim(words, _LETTERS), " "
    )
    return pc.if_else(
        pc.match_substring_regex(words, f"^{_PLAIN_WORD}$"), normalized, words
    )


def _encode_each(
    texts: pa.Array, encode: Callable[[str], list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), array("q", [0])
    for text in texts.to_numpy(zero_copy_only=False):
        ids.fromlist(encode(text))
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets)
