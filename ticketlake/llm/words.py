"""Tokenization, hashing and sliding windows over batches of text as flat NumPy arrays, for use inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task processes at a time, regardless of Spark's Arrow batch size.
CHUNK_BYTES = 2 << 20

# Odd 64-bit multipliers with well-distributed bits, from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


class TokenizedTexts(NamedTuple):
    """The concatenated words of several texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary, seed)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class Windows(NamedTuple):
    """Each window's text index (``owner``), ``position`` in that text and ``start`` offset in the flat word array."""

    owner: np.ndarray
    position: np.ndarray
    start: np.ndarray

    def where(self, mask: np.ndarray) -> "Windows":
        """Return the windows selected by ``mask``."""
        return Windows(*(column[mask] for column in self))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = np.diff(counts_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def sliding_windows(counts: np.ndarray, width: int) -> Windows:
    """Return all windows of ``width`` items that lie within a single text, given per-text item ``counts``."""
    window_counts = np.maximum(counts - width + 1, 0)
    text_ids = np.repeat(np.arange(len(counts)), window_counts)
    positions = np.arange(len(text_ids)) - counts_to_offsets(window_counts)[text_ids]
    return Windows(text_ids, positions, counts_to_offsets(counts)[text_ids] + positions)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    mixed = left * _HASH_MULTIPLIERS[0] + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` items by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span += step
    return hashes


def flag_repeated_hashes(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same text."""
    return (
        pd.Series(combine_hashes(text_ids.astype(np.uint64), hashes))
        .duplicated()
        .to_numpy()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Split flat values into segments of the given lengths, each stored as raw bytes."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def iter_chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) bounds of consecutive chunks whose item sizes sum to about ``target_size``."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        for start, stop in iter_chunk_bounds(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, stop - start)
