"""Wrapper for applying a ``tokenizers`` tokenizer to Arrow arrays inside Spark tasks."""

import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ticketlake.llm.words import (
    to_list_array,
    counts_to_offsets,
    iter_chunk_bounds,
    split_words,
)

# The concatenated token ids of several texts, and the token count of each text.
FlatIds = tuple[np.ndarray, np.ndarray]

# Size limit of each worker's word-to-ids cache. When it is exceeded, the newer half is evicted.
MAX_CACHE_BYTES = 64 << 20

# Target size of a batch of texts, to amortize the cost of matching each batch against the whole cache.
RUN_BYTES = 5 << 20

# Input size per tokenizer call, kept small because the library uses far more memory than the text it encodes.
BYTES_PER_CALL = 4 << 10

# Uncached words are joined with this rare single-token delimiter, since one call is faster than one call per word.
_SEPARATOR = "~"

# If a tokenizer discards whitespace, encoding this text gives the same ids as encoding each of its words separately.
_PROBE_TEXT = "  The cat 's\tlong-\n\nterm  plan ,\v\f\r1 2 \u0301e ! "

# A "plain" word consists of Latin-1 letters (its stem), optionally followed by these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"


class Codec:
    """Encodes without special tokens, truncation or padding, and decodes with special tokens kept.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached, which gives the same
    ids at a fraction of the cost. If it is also case-insensitive and splits off trailing punctuation,
    "Word", "word" and "word," share one cache entry for their stem.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_limit = max(self._tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(self.id_limit)), pa.string()
        )
        self._by_word, self._separator_ids = (
            self._encodes_word_by_word(),
            self.encode_one(_SEPARATOR),
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = (
            _to_numpy_mask(pc.ends_with(self._tokens, suffix))
            if suffix
            else np.zeros(self.id_limit, bool)
        )
        self._by_stem = self._by_word and self._encodes_plain_words_alike()

    def encode_one(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null text produces an empty list."""
        if not self._by_word:
            return _encode_in_batches(texts.fill_null(""), self._encode_each)
        words = split_words(texts)
        lookup_ids = self._ids_by_stem if self._by_stem else self._ids_of
        ids = lookup_ids(words.vocabulary.cast(pa.string())).take(words.codes)
        return to_list_array(
            ids.flatten(),
            np.diff(ids.offsets.to_numpy()[counts_to_offsets(words.counts)]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids. A null list produces an empty string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.id_limit))
        )
        counts = ids.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            flat_ids = flat_ids[is_known]
            tokens = tokens.drop_null()
            counts = np.diff(counts_to_offsets(is_known)[counts_to_offsets(counts)])
        if self._tokenizer.decoder is None:
            return pc.binary_join(to_list_array(tokens, counts), " ")
        texts = self._tokenizer.decode_batch(
            to_list_array(flat_ids, counts).to_pylist(), skip_special_tokens=False
        )
        return pa.array(texts, pa.string())

    def _encodes_word_by_word(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        per_word_ids = np.concatenate(
            [self.encode_one(word) for word in _PROBE_TEXT.split()]
        )
        return all(
            token.split() == [token] for token in added_tokens
        ) and np.array_equal(self.encode_one(_PROBE_TEXT), per_word_ids)

    def _encodes_plain_words_alike(self) -> bool:
        """Check that a plain word's stem is encoded case-insensitively as one word, separately from its punctuation."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            re.fullmatch(f"[{_LETTERS}{_PUNCTUATION}]+", token)
            for token in added_tokens
        ):
            return False
        endings = [(letter, mark) for letter in _LETTERS for mark in _PUNCTUATION]
        joined_text, spaced_text = (
            " ".join(map(sep.join, endings)) for sep in ("", " ")
        )
        is_one_word = self._ends_word[self.encode_one(_LETTERS)].sum() == 1
        return is_one_word and np.array_equal(
            self.encode_one(joined_text), self.encode_one(spaced_text.lower())
        )

    def _encode_each(self, texts: Sequence[bytes]) -> FlatIds:
        encoded = [self.encode_one(text.decode(errors="replace")) for text in texts]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _encode_words(self, words: Sequence[bytes]) -> FlatIds:
        ids = self.encode_one(
            f" {_SEPARATOR} ".encode().join([*words, b""]).decode(errors="replace")
        )
        word_ends = (
            np.flatnonzero(ids == self._separator_ids)
            if len(self._separator_ids) == 1
            else ()
        )
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1

    def _encode_stems(self, stems: Sequence[bytes]) -> FlatIds:
        """Encode letter-only words in one call. No separator is needed, as each has exactly one end-of-word token."""
        ids = self.encode_one(b" ".join(stems).decode())
        word_ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(stems)
            else self._encode_each(stems)
        )

    def _ids_by_stem(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, looking up plain words as a lowercase stem plus punctuation."""
        is_plain = pc.match_substring_regex(
            vocabulary, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(vocabulary, _PUNCTUATION)),
            vocabulary,
        )
        punctuation = pc.utf8_ltrim(pc.if_else(is_plain, vocabulary, ""), _LETTERS)
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        ids = self._ids_of(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return to_list_array(ids.flatten(), np.diff(ids.offsets.to_numpy()[::2]))

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        matches = pc.index_in(self._words, value_set=vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_stem = self._by_stem & _to_numpy_mask(
            pc.match_substring_regex(vocabulary.take(misses), f"^[{_LETTERS}]+$")
        )
        cache_indices[np.concatenate([misses[is_stem], misses[~is_stem]])] = len(
            self._words
        ) + np.arange(len(misses))
        stems = vocabulary.take(misses[is_stem])
        other_words = vocabulary.take(misses[~is_stem])
        encoded = _encode_in_batches(stems, self._encode_stems), _encode_in_batches(
            other_words, self._encode_words
        )
        words = pa.concat_arrays([self._words, stems, other_words])
        ids = pa.concat_arrays([self._word_ids, *encoded])
        n_cached = (
            len(words)
            if words.nbytes + ids.nbytes <= MAX_CACHE_BYTES
            else len(self._words) // 2
        )
        self._words, self._word_ids = words[:n_cached], ids[:n_cached]
        return ids.take(cache_indices)


def broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Callable[[], Codec]:
    """Broadcast a tokenizer file and return a function that lazily creates the codec on each worker.

    Python workers retain broadcast values across tasks, so the codec and its word cache are reused.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_codec() -> Codec:
        if "codec" not in broadcast_state.value:
            broadcast_state.value["codec"] = Codec(broadcast_state.value["definition"])
        return broadcast_state.value["codec"]

    return get_codec


def _to_numpy_mask(condition: pa.BooleanArray) -> np.ndarray:
    return condition.fill_null(False).to_numpy(zero_copy_only=False)


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[Sequence[bytes]], FlatIds]
) -> pa.ListArray:
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    results = [
        encode(text_bytes[start:stop])
        for start, stop in iter_chunk_bounds(
            pc.binary_length(texts).to_numpy(), BYTES_PER_CALL
        )
    ]
    ids, counts = zip((np.empty(0, np.int32),) * 2, *results)
    return to_list_array(np.concatenate(ids), np.concatenate(counts))
