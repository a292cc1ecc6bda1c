"""Test that the Jaccard similarity join finds exactly the same pairs as a brute-force all-pairs comparison."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql
from ticketlake.definitions import load_sql_definition
from ticketlake.llm import jaccard
from ticketlake.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from ticketlake.llm.queries import near_duplicate_documents


def generate_near_duplicates(seed):
    """Generate clusters in which each text is an edit of an earlier one, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(8):
        members = [
            words(rng.choice([6, 20, 60, 120]), cluster_id)
            + words(12, "boilerplate") * (cluster_id % 2)
        ]
        for _ in range(20):
            edited = list(rng.choice(members))
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(edited) + 1)
                edited[position : position + rng.randrange(2)] = words(
                    rng.randrange(3), rng.random()
                )
            members.append(edited)
        texts += map(" ".join, members)
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("width, threshold", [(5, 0.75), (2, 0.9)])
def test_groups_match_brute_force(spark, small_batches, width, threshold):
    texts = generate_near_duplicates(width)
    result_df = near_duplicate_groups(make_documents_df(spark, texts), width, threshold)
    assert collect_sorted_rows(result_df) == brute_force.jaccard_groups(
        texts, width, threshold
    )


def test_pairs_and_members_cover_all_edges(spark):
    texts = generate_near_duplicates(1)
    shingle_sets = {
        doc_id: brute_force.shingles(text) for doc_id, text in texts.items()
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
    }
    edges = brute_force.jaccard_edges(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 0.5
    )
    pairs_df, members_df = similar_pairs(make_documents_df(spark, texts), threshold=0.5)
    assert collect_sorted_rows(pairs_df, "a", "b", "overlap") == sorted(
        (*pair, overlap) for pair, overlap in edges.items()
    )
    assert dict(collect_sorted_rows(members_df)) == {
        doc_id: canonical_ids[shingles] if shingles else doc_id
        for doc_id, shingles in shingle_sets.items()
    }


def test_edge_case_rows_and_threshold_boundary(spark):
    long_words = words(60_000, "long")
    base_words = words(104, "base")
    texts = {
        **dict(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])),
        30: " ".join(long_words),
        31: " ".join(long_words[5_000:]),
        32: " ".join(long_words[:30_000] + words(30_000, "other half")),
        40: " ".join(base_words),
        41: " ".join(base_words[:79]),
        42: " ".join(base_words[26:]),
    }
    docs = make_documents_df(
        spark,
        [*texts.items(), (None, texts[40]), (41, texts[41]), (42, "a"), (42, None)],
    )
    actual = collect_sorted_rows(
        near_duplicate_groups(
            with_conflicting_columns(docs, "n_shingles", "component_id", "ranks", "a")
        )
    )
    assert actual == brute_force.jaccard_groups(texts)
    assert actual[-3:] == [(40, 100, 40), (41, 75, 40), (42, 74, 42)]


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    base_words = words(200, "base")
    pair_counts = []
    original_similar = jaccard._similar

    def spy_similar(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_similar", spy_similar)
    texts = {
        n: " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 + 1 :]])
        for n in range(600)
    }
    docs = with_conflicting_columns(make_documents_df(spark, texts), "component_id")
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [(0, texts[0], "clash")]
    assert sum(pair_counts) < 10 * len(texts)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, {})).collect() == []


def test_query_matches_sql_definition(spark, each_data_dir):
    expected = run_sql(load_sql_definition("near_duplicate_documents"), each_data_dir)
    assert_same_table(near_duplicate_documents(spark, each_data_dir), expected)
