"""Distributed BPE encoding using a tree merge, and BPE decoding.

Long texts are recursively split in half, ignoring word boundaries, and the leaves are encoded in separate
tasks. The results are then merged bottom-up. Tokens near a split point may be wrong, so a window around it
is re-encoded and doubled in size until its tokens exactly match those on both sides. A BPE token sequence is
the correct encoding if every adjacent pair is, so splicing at matching tokens gives the same ids as encoding
the whole text.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
)

from ticketlake.llm.codec import Codec, broadcast_codec
from ticketlake.llm.corpus import null_to_empty
from ticketlake.llm.words import (
    CHUNK_BYTES,
    to_list_array,
    iter_text_chunks,
    iter_chunk_bounds,
)

LEAF_CHARS = 32_768

# Initial window size on each side of a split point, much longer than any special token.
INITIAL_WINDOW_CHARS = 64

# Minimum number of consecutive tokens that a window must share with each side.
MIN_MATCHING_TOKENS = 4


class EncodedSpan(NamedTuple):
    """A text span and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, token ``ids`` and, optionally, their ``decoded`` text.

    For any text length, the ids match the ``tokenizers`` library with no added special tokens, truncation or
    padding. Null or empty text produces no ids. Every input row produces an output row, even if its ``doc_id``
    is null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf needs at least one character")
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )

    def build_batch(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        batch = pa.record_batch({"doc_id": doc_ids, "ids": ids})
        return (
            batch.append_column("decoded", get_codec().decode(ids))
            if with_decoded
            else batch
        )

    def encode_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield build_batch(chunk["doc_id"], get_codec().encode(chunk["text"]))

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        spans = [
            EncodedSpan(text.as_py(), ids.values.to_numpy())
            for text, ids in zip(leaves["text"], leaves["ids"])
        ]
        ids = merge_spans(spans, get_codec().encode_one).ids
        row = build_batch(
            leaves["doc_id"][:1].combine_chunks(),
            to_list_array(ids, np.array([len(ids)])),
        )
        return pa.Table.from_batches([row]).append_column(
            "copies", leaves["copies"][:1]
        )

    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    fits_leaf = octet_length("text") <= leaf_chars
    leaves = _encode_leaves(texts.where(~fits_leaf), get_codec, leaf_chars)
    merged = leaves.groupBy("doc_id", "digest").applyInArrow(
        merge_leaves, f"{schema}, copies bigint"
    )
    with_duplicates = merged.withColumn(
        "copies", explode(sequence(lit(1), "copies"))
    ).drop("copies")
    return (
        texts.where(fits_leaf)
        .mapInArrow(encode_short_texts, schema)
        .union(with_duplicates)
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return its ``doc_id`` and ``decoded`` text, keeping special tokens.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string.
    """
    get_codec = broadcast_codec(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_chunk_bounds(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES // 4
            ):
                chunk = batch.slice(start, stop - start)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": get_codec().decode(chunk["ids"]),
                    }
                )

    return encoded.select(col("doc_id").cast("bigint"), "ids").mapInArrow(
        decode_batches, "doc_id bigint, decoded string"
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve the text into leaves of at most ``leaf_chars`` characters, preserving order."""
    if len(text) <= leaf_chars:
        return [text]
    return split_into_leaves(text[: len(text) // 2], leaf_chars) + split_into_leaves(
        text[len(text) // 2 :], leaf_chars
    )


def merge_spans(
    spans: Sequence[EncodedSpan], encode: Callable[[str], np.ndarray]
) -> EncodedSpan:
    """Merge consecutive spans bottom-up in a balanced binary tree."""
    if len(spans) == 1:
        return spans[0]
    middle = len(spans) // 2
    left = merge_spans(spans[:middle], encode)
    right = merge_spans(spans[middle:], encode)
    radius = INITIAL_WINDOW_CHARS
    while (ids := _splice(left, right, radius, encode)) is None:
        radius *= 2
    return EncodedSpan(left.text + right.text, ids)


def _encode_leaves(
    texts: DataFrame, get_codec: Callable[[], Codec], leaf_chars: int
) -> DataFrame:
    """Return the leaves of each distinct row with their token ``ids`` and the row's occurrence count (``copies``)."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            leaves = []
            for row_index, text in enumerate(chunk["text"].to_pylist()):
                digest = sha256(text.encode()).digest()
                leaves += [
                    (row_index, digest, *leaf)
                    for leaf in enumerate(split_into_leaves(text, leaf_chars))
                ]
            row_indices, *columns = map(pa.array, zip(*leaves))
            yield pa.record_batch(
                [chunk["doc_id"].take(row_indices), *columns],
                ["doc_id", "digest", "leaf", "text"],
            )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield chunk.append_column("ids", get_codec().encode(chunk["text"]))

    schema = "doc_id bigint, digest binary, leaf bigint, text string"
    leaves = texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        split_batches, schema
    )
    deduplicated = leaves.groupBy("doc_id", "digest", "leaf").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    return deduplicated.mapInArrow(
        encode_batches, f"{schema}, copies bigint, ids array<int>"
    )


def _splice(
    left: EncodedSpan,
    right: EncodedSpan,
    radius: int,
    encode: Callable[[str], np.ndarray],
) -> np.ndarray | None:
    """Return the ids of the concatenated spans, or None if a window of this ``radius`` does not match both sides.

    Each half of the window is also encoded separately. ``tail`` starts with the window and ends with the left
    span, so tokens that it shares with both are aligned at the same text offset. The same applies to ``head``.
    """
    start, stop = _window_bounds(left.text, right.text, radius)
    tail = encode(left.text[start:])
    head = encode(right.text[:stop])
    window = encode(left.text[start:] + right.text[:stop])
    prefix_len = suffix_len = 0
    if start > 0:
        prefix_len = _common_prefix_length(window, tail)
        if (
            prefix_len + _common_prefix_length(left.ids[::-1], tail[::-1])
            < len(tail) + MIN_MATCHING_TOKENS
        ):
            return None
    if stop < len(right.text):
        suffix_len = _common_prefix_length(window[prefix_len:][::-1], head[::-1])
        if (
            suffix_len + _common_prefix_length(right.ids, head)
            < len(head) + MIN_MATCHING_TOKENS
        ):
            return None
    left_ids = left.ids[: len(left.ids) - len(tail) + prefix_len]
    right_ids = right.ids[len(head) - suffix_len :]
    return np.concatenate(
        [left_ids, window[prefix_len : len(window) - suffix_len], right_ids]
    )


def _window_bounds(left: str, right: str, radius: int) -> tuple[int, int]:
    """Return the window's start offset in ``left`` and stop offset in ``right``.

    The window covers whole runs of combining marks, since Unicode normalisation can reorder them over any distance.
    """
    start = max(len(left) - radius, 0)
    stop = min(radius, len(right))
    while start > 0 and unicodedata.category(left[start]).startswith("M"):
        start -= 1
    while stop < len(right) and unicodedata.category(right[stop]).startswith("M"):
        stop += 1
    return start, stop


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
