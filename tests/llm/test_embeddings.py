"""Test that spherical cap filtering finds the same similar pairs as a brute-force all-pairs comparison."""

from functools import reduce

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import read_sample_column, with_conflicting_columns
from tests.support import collect_sorted_rows
from ticketlake.llm.embeddings import near_duplicate_vectors
from ticketlake.llm.product_code import MIN_CAPS, generate_random_codes, l2_normalize
from ticketlake.llm.queries import near_duplicate_embeddings


def make_vectors_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "vec_id long, embedding array<double>")


def test_list_decode_returns_exactly_the_directions_above_cap_threshold():
    code = generate_random_codes(20, 70_000, 0.95, 0.9, seed=0)[0]
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(50, 20)))
    rows, directions = code.list_decode(vectors)
    for row, scores in enumerate(code.scores(vectors).transpose(1, 0, 2)):
        dot_products = reduce(np.add.outer, scores).ravel()
        cap_threshold = min(code.height, np.sort(dot_products)[-MIN_CAPS])
        assert (
            directions[rows == row].tolist()
            == np.flatnonzero(dot_products >= cap_threshold).tolist()
        )


@pytest.mark.parametrize(
    "dimensions, n_directions", [(2, 32), (64, 10**6), (64, 10**9), (384, 10**6)]
)
def test_recall_at_threshold_holds_across_code_sizes(dimensions, n_directions):
    vectors, noise = l2_normalize(
        np.random.default_rng(2).normal(size=(2, 1_000, dimensions))
    )
    noise = l2_normalize(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    neighbors = 0.95 * vectors + np.sqrt(1 - 0.95**2) * noise
    matched_rows = set()
    for code in generate_random_codes(dimensions, n_directions, 0.95, 0.999, seed=0):
        matched_rows |= {
            row
            for row, _ in set(zip(*code.list_decode(vectors)))
            & set(zip(*code.list_decode(neighbors)))
        }
    assert len(matched_rows) >= 990


def test_clusters_larger_than_a_tile_count_each_edge_once(spark, small_batches):
    rng = np.random.default_rng(3)
    centroids = np.repeat(rng.normal(size=(60, 32)), [90, 20, 5, 2, *[1] * 56], axis=0)
    points = (centroids + rng.normal(scale=0.1, size=centroids.shape)).tolist()
    vectors = dict(
        zip(rng.permutation(len(points) + 30).tolist(), points + points[80:95] * 2)
    )
    result_df = near_duplicate_vectors(
        make_vectors_df(spark, vectors.items()), tile_rows=16
    )
    assert collect_sorted_rows(result_df) == brute_force.cosine_groups(vectors)


def test_edge_case_rows_and_transitive_matches_near_threshold(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    scaled = [[3 * scale, 4 * scale, 0.0] for scale in (1.0, 1e300, 1e-300, -1.0)] + [
        [3.0, 4.0, 0.0, 0.0],
        [2.0],
    ]
    angles = np.cumsum(np.arccos([1, 0.9501, 0.9501, 0.9499, 0.9501]))
    vectors = dict(
        enumerate(
            [
                *invalid,
                *invalid,
                *scaled,
                *np.c_[np.cos(angles), np.sin(angles)].tolist(),
            ]
        )
    )
    vectors_df = make_vectors_df(
        spark, [*vectors.items(), (None, scaled[0]), (12, scaled[0]), (12, None)]
    )
    actual = collect_sorted_rows(
        near_duplicate_vectors(
            with_conflicting_columns(vectors_df, "digest", "n_links", "kept", "label")
        )
    )
    assert actual == brute_force.cosine_groups(vectors)
    assert [component for _, _, component, _ in actual[-5:]] == [18, 18, 18, 21, 21]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, each_data_dir):
    expected = brute_force.cosine_groups(
        read_sample_column(each_data_dir, "embeddings", "embedding")
    )
    assert (
        collect_sorted_rows(near_duplicate_embeddings(spark, each_data_dir)) == expected
    )
