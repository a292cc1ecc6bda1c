"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences include every residue. Short
windows, called anchors, are hashed only at word positions in the cover. Regardless of a passage's offset in two
documents, both have an anchor at the same relative position within one period. Each shared anchor is then
extended in both directions to the full windows that contain it, which are compared to confirm the match. Text
that is not near a shared anchor needs no further comparison.

Windows are compared by a 96-bit hash. No document pairs are generated: each window only needs the smallest
id of the documents that contain it.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    floor,
    get,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from ticketlake.functions.columns import let
from ticketlake.llm.corpus import (
    deduplicate_by_key,
    extract_words_with_whitespace,
    total_text_bytes,
    get_unique_id_texts,
    unnest_row,
    word_count,
    nest_row,
)
from ticketlake.llm.shared_keys import TYPICAL_WORD_BYTES, KeyBatch, find_shared_keys
from ticketlake.llm.words import (
    counts_to_offsets,
    split_words,
    hash_windows,
    sliding_windows,
)
from ticketlake.operators.execution import checkpoint, with_columns_once
from ticketlake.operators.joins import join_summary

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

SPANS_TYPE = "array<struct<start: int, stop: int>>"


class AnchorScheme(NamedTuple):
    """Anchor placement that gives any two equal windows of ``window_words`` words an anchor at the same offset."""

    window_words: int
    period: int

    @classmethod
    def for_window(cls, window_words: int) -> "AnchorScheme":
        """Choose the longest period whose anchors span at least a third of the window, so chance matches are rare."""
        if window_words < 1:
            raise ValueError("A window needs at least one word")
        return cls(
            window_words,
            max(
                period
                for period in DIFFERENCE_COVERS
                if period <= 1 + 2 * window_words // 3
            ),
        )

    @property
    def density(self) -> float:
        """The fraction of positions that are anchors."""
        return len(DIFFERENCE_COVERS[self.period]) / self.period


def find_duplicate_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that duplicates a window from one with a smaller id.

    A span is a zero-based, half-open word range from ``start`` to ``stop`` that merges overlapping or adjacent
    duplicate windows. Duplicates within a single document are ignored. Edge cases are handled as in
    ``remove_duplicate_spans``.
    """
    return _compute_duplicate_spans(
        get_unique_id_texts(docs), AnchorScheme.for_window(window_words)
    )


def remove_duplicate_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove the spans identified by ``find_duplicate_spans`` from each document's ``text``.

    Adds ``n_words`` (before removal), ``n_removed`` and ``spans``, overwriting any columns with those names. Other
    columns are preserved. Remaining words keep their trailing whitespace. Text without duplicates, including
    text that is null, empty or shorter than a window, is returned unchanged. Long text is searched in full. Rows
    with a null id are dropped, and rows are deduplicated by id, keeping the one whose text sorts last. Empty
    input produces an empty result.
    """
    docs = deduplicate_by_key(docs)
    spans_df = _compute_duplicate_spans(
        docs.select("doc_id", "text"), AnchorScheme.for_window(window_words)
    )
    text = col("row.text")
    spans_or_empty = coalesce("spans", array().cast(SPANS_TYPE))
    return unnest_row(
        join_summary(nest_row(docs), spans_df, ["doc_id"]),
        text=when(col("spans").isNull(), text).otherwise(
            _remove_spans(text, col("spans"))
        ),
        n_words=word_count(text),
        n_removed=aggregate(
            spans_or_empty,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span.stop - span.start,
        ),
        spans=spans_or_empty,
    )


def _compute_duplicate_spans(texts: DataFrame, scheme: AnchorScheme) -> DataFrame:
    n_anchors = total_text_bytes(texts) / TYPICAL_WORD_BYTES * scheme.density
    shared_keys_df = find_shared_keys(
        texts, partial(_extract_anchor_keys, scheme=scheme), n_anchors
    )
    anchors_df = shared_keys_df.select(
        "doc_id", col("positions").alias("anchors")
    ).where(size("anchors") > 0)
    anchors_df = checkpoint(anchors_df, free_shuffles=True)

    # Each period that contains an anchor expands to roughly `scheme.period` windows.
    periods = array_distinct(
        transform("anchors", lambda position: floor(position / scheme.period))
    )
    n_windows = (anchors_df.agg(F.sum(size(periods))).first()[0] or 0) * scheme.period
    windows_df = find_shared_keys(
        texts.join(anchors_df, "doc_id"),
        partial(_extract_extended_keys, scheme=scheme),
        n_windows,
    )
    starts = F.filter(
        "positions", lambda _, index: col("first_docs")[index] < col("doc_id")
    )
    duplicates_df = with_columns_once(windows_df, starts=starts).where(
        size("starts") > 0
    )
    spans_df = duplicates_df.select(
        "doc_id", _merge_windows(col("starts"), scheme.window_words).alias("spans")
    )
    return checkpoint(spans_df, free_shuffles=True)


def _extract_anchor_keys(chunk: pa.RecordBatch, scheme: AnchorScheme) -> KeyBatch:
    words = split_words(chunk["text"])
    width = scheme.window_words - scheme.period + 1
    windows = sliding_windows(words.counts, width)
    in_cover = np.isin(np.arange(scheme.period), DIFFERENCE_COVERS[scheme.period])[
        windows.position % scheme.period
    ]
    anchors = windows.where(
        in_cover & (words.counts >= scheme.window_words)[windows.owner]
    )
    return KeyBatch(
        anchors.owner,
        hash_windows(words.hashes(), width)[anchors.start],
        anchors.position,
    )


def _extract_extended_keys(chunk: pa.RecordBatch, scheme: AnchorScheme) -> KeyBatch:
    """Return keys for the full windows that contain one of their document's shared ``anchors``."""
    words = split_words(chunk["text"])
    anchors = chunk["anchors"]
    anchor_offsets = (
        np.repeat(counts_to_offsets(words.counts)[:-1], anchors.value_lengths())
        + anchors.flatten().to_numpy()
    )
    anchor_prefix_sums = counts_to_offsets(
        np.bincount(anchor_offsets, minlength=len(words.codes))
    )
    windows = sliding_windows(words.counts, scheme.window_words)
    windows = windows.where(
        anchor_prefix_sums[windows.start + scheme.period]
        > anchor_prefix_sums[windows.start]
    )
    hashes, check_hashes = (
        hash_windows(words.hashes(seed), scheme.window_words)[windows.start]
        for seed in (1, 2)
    )
    return KeyBatch(windows.owner, hashes, windows.position, check_hashes)


def _merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted in ascending order."""
    first_starts = F.filter(
        starts,
        lambda start, index: coalesce(
            start > get(starts, index - 1) + width, lit(True)
        ),
    )
    last_starts = F.filter(
        starts,
        lambda start, index: coalesce(
            get(starts, index + 1) > start + width, lit(True)
        ),
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + width).alias("stop")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def select_words_outside_spans(words: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(words, start + 1, stop - start),
            )
        )

    return array_join(
        let(extract_words_with_whitespace(text), select_words_outside_spans), ""
    )
