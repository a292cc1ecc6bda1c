"""Exact Jaccard self-join over word shingles using vertical partitioning.

The method follows Rong et al., "Fast and scalable distributed set similarity joins for big data
analytics", 2017. Shingles are ordered globally, rarest first, and that ordering is partitioned into
fragments, which splits each document's set into segments. The overlap of two sets is computed separately
on their segments in each fragment, and the partial counts are summed per pair.

Candidate pairs are pruned losslessly with prefix and positional filtering. The overlap of two sets is at most
the number of shingles remaining in either set from their first common shingle onward. Each position in a set
therefore bounds the size of a matching set, and only a prefix of the set can produce candidates.

Shingles are compared by 58 bits of their hash.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_intersect,
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    log2,
    max_by,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from ticketlake.llm.corpus import (
    fingerprint,
    deduplicate_by_key,
    total_text_bytes,
    get_unique_id_texts,
    with_component_id,
)
from ticketlake.llm.shared_keys import (
    KEYS_PER_SHARD,
    TYPICAL_WORD_BYTES,
    KeyBatch,
    find_shared_keys,
)
from ticketlake.llm.words import (
    counts_to_offsets,
    flag_repeated_hashes,
    split_words,
    hash_windows,
    sliding_windows,
)
from ticketlake.operators.components import with_component
from ticketlake.operators.execution import checkpoint, with_columns_once
from ticketlake.operators.joins import join_summary

# A shingle's rank in the global order is its frequency band followed by this many bits of its hash.
HASH_BITS = 58

# Each frequency band is partitioned into 2 ** FRAGMENT_BITS fragments.
FRAGMENT_BITS = 2


class SimilarSets(NamedTuple):
    """The ``pairs`` of similar sets, and ``members``, which maps each document to its set's representative."""

    pairs: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents match if the Jaccard similarity of their shingle sets, after ASCII lowercasing, is at least
    the threshold. The groups are exact, but near-duplicates are not compared all-pairs. Each set is first
    compared with the pivot set of every shingle in its prefix, which connects most of a group. A second pass
    compares all pairs that survive pruning and are not yet connected.

    A text shorter than one shingle is treated as a single shingle. Null or empty texts have no shingles and
    never match, and long texts are not truncated. Rows with a null id are dropped; for duplicate ids, the row
    whose text sorts last is used. Other columns are ignored, and empty input produces an empty result.
    """
    ratio = _exact_ratio(threshold)
    sets = _build_ranked_sets(docs, shingle_words, ratio)
    classes = _deduplicate_sets(sets, ratio)
    prefixes = classes.drop("segments", "digest")
    pivot_edges = _similar(
        _pairs_with_pivots(_build_postings(prefixes, ratio)), classes, ratio
    )
    initial_components = _stored(
        with_component(prefixes, "doc_id", pivot_edges.select("a", "b"))
    )
    cross_edges = _similar(
        _pairs_across_components(_build_postings(initial_components, ratio)),
        classes,
        ratio,
    )
    edges = (
        cross_edges.select("a", "b")
        .union(initial_components.select("doc_id", "component"))
        .union(_map_to_representatives(sets, classes))
    )
    return with_component_id(
        sets.select("doc_id", "n_shingles"), "doc_id", edges.where("a != b")
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> SimilarSets:
    """Return every matching pair of distinct sets, for callers that need more than group membership.

    ``pairs`` has ids ``a`` < ``b`` with their ``overlap`` and ``jaccard``. Documents with identical sets appear
    there only under their smallest id, and ``members`` maps each ``doc_id`` to that ``representative``. Edge
    cases are handled as in ``near_duplicate_groups``.
    """
    ratio = _exact_ratio(threshold)
    sets = _build_ranked_sets(docs, shingle_words, ratio)
    classes = _deduplicate_sets(sets, ratio)
    singleton_components = classes.drop("segments", "digest").withColumn(
        "component", col("doc_id")
    )
    members = join_summary(
        sets.select("doc_id"), _map_to_representatives(sets, classes), ["doc_id"]
    )
    return SimilarSets(
        _similar(
            _pairs_across_components(_build_postings(singleton_components, ratio)),
            classes,
            ratio,
        ),
        members.withColumn("representative", coalesce("representative", "doc_id")),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, preserving all columns."""
    docs = deduplicate_by_key(docs)
    representatives = near_duplicate_groups(docs, shingle_words, threshold).where(
        "doc_id = component_id"
    )
    return join_summary(docs, representatives.select("doc_id"), ["doc_id"], "left_semi")


def _exact_ratio(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _stored(sets: DataFrame) -> DataFrame:
    """Checkpoint a table of sets and coalesce it based on its size, since it is read many times."""
    sets = checkpoint(sets, free_shuffles=True)
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    (n_shingles,) = sets.coalesce(parallelism).agg(F.sum("n_shingles")).first()
    return sets.coalesce(max(parallelism, (n_shingles or 0) // KEYS_PER_SHARD))


def _shingle_keys(chunk: pa.RecordBatch, width: int) -> KeyBatch:
    words = split_words(pc.ascii_lower(chunk["text"]))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(
        words.hashes(), np.repeat(counts_to_offsets(words.counts)[1:], padding), 0
    )
    windows = sliding_windows(words.counts + padding, width)
    hashes = hash_windows(padded, width)[windows.start]
    is_first_occurrence = ~flag_repeated_hashes(hashes, windows.owner)
    return KeyBatch(windows.owner[is_first_occurrence], hashes[is_first_occurrence])


def _build_ranked_sets(docs: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Return each document's ``n_shingles`` and the sorted ``ranks`` of the shingles it shares with others.

    Unshared shingles come first in the global order and never contribute to an overlap. ``ranks`` is null if
    too few shingles are shared for the document to match.
    """
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    docs = get_unique_id_texts(docs)
    shared_shingles = find_shared_keys(
        docs,
        partial(_shingle_keys, width=width),
        total_text_bytes(docs) / TYPICAL_WORD_BYTES,
    )

    def compute_rank(shingle: Column, doc_frequency: Column) -> Column:
        return shiftleft(floor(log2(doc_frequency)), HASH_BITS) + shiftrightunsigned(
            shingle, 64 - HASH_BITS
        )

    size = col("n_keys")
    n_shared = F.size("hashes").cast("bigint")
    can_match = (size > 0) & (n_shared * ratio.denominator >= size * ratio.numerator)
    ranked = with_columns_once(
        shared_shingles,
        ranks=when(can_match, sort_array(zip_with("hashes", "holders", compute_rank))),
    )
    digest = fingerprint("ranks", when(n_shared < size, col("doc_id")))
    sets = ranked.select(
        "doc_id", size.alias("n_shingles"), "ranks", digest.alias("digest")
    )
    return _stored(sets)


def _deduplicate_sets(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per distinct set that could match, with its smallest id, ``prefix`` and ``segments``."""

    def get_fragment(rank: Column) -> Column:
        return shiftright(rank, HASH_BITS - FRAGMENT_BITS)

    def build_segment(fragment: Column) -> Column:
        ranks = F.filter("ranks", lambda rank: get_fragment(rank) == fragment)
        return struct(fragment.alias("fragment"), ranks.alias("ranks"))

    classes = (
        sets.where(col("ranks").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), any_value("ranks").alias("ranks"))
    )
    min_overlap = expr(
        f"(n_shingles * {ratio.numerator} - 1) div {ratio.denominator} + 1"
    )
    segmented = classes.withColumns(
        {
            "n_shared": F.size("ranks").cast("bigint"),
            "prefix": F.slice("ranks", 1, F.size("ranks") - min_overlap + 1),
            "segments": transform(
                array_distinct(transform("ranks", get_fragment)), build_segment
            ),
        }
    )
    return _stored(segmented.drop("ranks"))


def _map_to_representatives(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Map each ``doc_id`` whose set could match to its ``representative``."""
    members = sets.where(col("ranks").isNotNull()).select("doc_id", "digest")
    representatives = classes.select("digest", col("doc_id").alias("representative"))
    return join_summary(members, representatives, ["digest"], "inner").drop("digest")


def _build_postings(prefixes: DataFrame, ratio: Fraction) -> DataFrame:
    """Build an inverted index with one row per prefix ``shingle`` and the set that contains it (``holder``).

    ``holder.reach`` is the maximum size of a matching set, assuming this is their first common shingle.
    """
    numerator = ratio.numerator
    denominator = ratio.denominator
    max_match_size = expr(
        f"(n_shared - place) * {numerator + denominator} div {numerator} - n_shingles"
    )
    posting = struct(
        col("doc_id").alias("id"),
        col("n_shingles").alias("size"),
        max_match_size.alias("reach"),
    )
    return prefixes.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).withColumn("holder", posting)


def _passes_size_filter(left: str, right: str) -> Column:
    return expr(f"{left}.size <= {right}.reach and {right}.size <= {left}.reach")


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    pairs = candidates.where(_passes_size_filter("holder", "partner")).selectExpr(
        "least(holder.id, partner.id) as a",
        "greatest(holder.id, partner.id) as b",
        "holder.size + partner.size as both_sizes",
    )
    return pairs.where("a != b").distinct()


def _pairs_with_pivots(postings: DataFrame) -> DataFrame:
    """Pair each set containing a shingle with its pivot: the most typical set, with the highest ``reach / size``."""
    pivot_score = struct(expr("holder.reach / holder.size"), bitwise_not("holder.id"))
    pivots = postings.groupBy("shingle").agg(
        max_by("holder", pivot_score).alias("partner"), count("*").alias("n")
    )
    return _distinct_pairs(
        join_summary(postings, pivots.where("n > 1"), ["shingle"], "inner")
    )


def _pairs_across_components(postings: DataFrame) -> DataFrame:
    """Return all candidate pairs that survive pruning and differ in ``component``.

    Each set is checked against the size bounds of the other components before it is joined to their members.
    This avoids generating pairs within a component, or with a component that fails the size filter.
    """
    # The smaller set of a matching pair always has a reach of at least its own size.
    smaller_sets = postings.where("holder.reach >= holder.size").selectExpr(
        "shingle", "component as other", "holder as partner"
    )
    bounds = struct(
        F.min("partner.size").alias("size"), F.max("partner.reach").alias("reach")
    )
    component_bounds = smaller_sets.groupBy("shingle", "other").agg(
        bounds.alias("bounds")
    )
    probes = join_summary(postings, component_bounds, ["shingle"], "inner").where(
        expr("component != other and bounds.size <= holder.size")
        & _passes_size_filter("holder", "bounds")
    )
    return _distinct_pairs(
        join_summary(probes, smaller_sets, ["shingle", "other"], "inner").where(
            "partner.size <= holder.size"
        )
    )


def _similar(pairs: DataFrame, classes: DataFrame, ratio: Fraction) -> DataFrame:
    """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the Jaccard threshold."""
    segments = classes.select("doc_id", inline("segments"))
    with_left_segments = join_summary(
        pairs, segments.toDF("a", "fragment", "ranks_a"), ["a"], "inner"
    )
    segment_pairs = join_summary(
        with_left_segments,
        segments.toDF("b", "fragment", "ranks_b"),
        ["b", "fragment"],
        "inner",
    )
    partial_overlap = F.size(array_intersect("ranks_a", "ranks_b"))
    pair_overlaps = segment_pairs.groupBy("a", "b", "both_sizes").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    overlap = col("overlap")
    union = col("both_sizes") - col("overlap")
    matches = pair_overlaps.where(
        overlap * ratio.denominator >= union * ratio.numerator
    )
    return matches.select("a", "b", "overlap", (overlap / union).alias("jaccard"))
