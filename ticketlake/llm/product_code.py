"""Random product codes whose codewords are the directions of spherical-cap filters.

The space is randomly rotated and split into blocks, each with its own small random codebook. A direction
combines one codeword from every block, so its dot product with a vector is a sum of per-block scores, and the
directions near a vector can be enumerated without an exhaustive search (Becker, Ducas, Gama and Laarhoven,
"New directions in nearest neighbor searching with applications to lattice sieving", 2016).
"""

from math import ceil, log, sqrt
from typing import NamedTuple

import numpy as np

MAX_BLOCK_CODEWORDS = 256
MIN_BLOCK_DIMENSIONS = 16

# The cap height is calibrated so that this fraction of vectors falls in at least MIN_CAPS of a code's caps.
# For each remaining vector, the height is lowered until it also falls in that many.
MIN_CAPS, SHARE_IN_MIN_CAPS = 3, 0.1

# Number of random vector pairs used to estimate a code's cap height and recall.
NUM_PROBES = 1_000


class ProductCode(NamedTuple):
    """A product code with ``words`` of shape (blocks, codewords, dimensions) and a cap ``height`` threshold."""

    words: np.ndarray
    height: float

    def list_decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row and direction indices, one entry per unit vector and cap containing it.

        Directions are built block by block, and pruned once the best remaining codewords cannot reach the height.
        """
        scores = self.scores(vectors)
        max_scores = scores.max(axis=2)
        slack = (
            max_scores.sum(axis=0)
            - np.minimum(_height_for_min_caps(scores), self.height)
            + 1e-12
        )
        row_indices = np.arange(len(vectors))
        directions = np.zeros(len(vectors), np.int64)
        for score_gaps in max_scores[:, :, None] - scores:
            candidate_indices, codeword_indices = np.nonzero(
                score_gaps[row_indices] <= slack[:, None]
            )
            row_indices = row_indices[candidate_indices]
            directions = (
                directions[candidate_indices] * score_gaps.shape[1] + codeword_indices
            )
            slack = slack[candidate_indices] - score_gaps[row_indices, codeword_indices]
        return row_indices, directions

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return dot products of shape (blocks, vectors, codewords), treating short vectors as zero-padded."""
        return vectors @ self.words[:, :, : vectors.shape[1]].transpose(0, 2, 1)


def generate_random_codes(
    dimensions: int, n_directions: int, cosine: float, recall: float, seed: int
) -> list[ProductCode]:
    """Generate enough independent codes that vectors of similarity ``cosine`` share a cap with probability ``recall``.

    Each code has at least ``n_directions`` directions. Random rotations make recall independent of where the
    two vectors lie.
    """
    rng = np.random.default_rng([seed, dimensions])
    n_blocks = max(2, ceil(log(n_directions, MAX_BLOCK_CODEWORDS)))
    n_codewords = max(2, ceil(n_directions ** (1 / n_blocks)))
    block_dim = max(ceil(dimensions / n_blocks), MIN_BLOCK_DIMENSIONS)

    def sample_codewords() -> np.ndarray:
        rotation, _ = np.linalg.qr(
            rng.normal(size=(n_blocks * block_dim, n_blocks * block_dim))
        )
        return (
            l2_normalize(rng.normal(size=(n_blocks, n_codewords, block_dim)))
            @ rotation.reshape(n_blocks, block_dim, -1)
            / sqrt(n_blocks)
        )

    probes, orthogonal = l2_normalize(
        rng.normal(size=(2, NUM_PROBES, n_blocks * block_dim))
    )
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * probes).sum(axis=1, keepdims=True) * probes
    )
    neighbors = cosine * probes + sqrt(1 - cosine**2) * orthogonal
    first_code = ProductCode(sample_codewords(), np.inf)
    height = round(
        float(
            np.quantile(
                _height_for_min_caps(first_code.scores(probes)), 1 - SHARE_IN_MIN_CAPS
            )
        ),
        4,
    )
    first_code = first_code._replace(height=height)
    colliding_rows = {
        row
        for row, _ in set(zip(*first_code.list_decode(probes)))
        & set(zip(*first_code.list_decode(neighbors)))
    }
    n_codes = ceil(
        log(1 - recall) / log(1 - (len(colliding_rows) + 1) / (NUM_PROBES + 2))
    )
    return [
        first_code,
        *(ProductCode(sample_codewords(), height) for _ in range(n_codes - 1)),
    ]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length along the last axis in double precision, avoiding overflow."""
    vectors = np.divide(
        vectors, np.abs(vectors).max(axis=-1, keepdims=True), dtype=np.float64
    )
    return vectors / np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))


def _height_for_min_caps(scores: np.ndarray) -> np.ndarray:
    """Return each vector's dot product with its ``MIN_CAPS``-th nearest direction."""
    top_scores = np.zeros((scores.shape[1], 1))
    for block_scores in np.sort(scores, axis=2)[:, :, -MIN_CAPS:]:
        top_scores = np.sort(
            (top_scores[:, :, None] + block_scores[:, None, :]).reshape(
                len(top_scores), -1
            ),
            axis=1,
        )[:, -MIN_CAPS:]
    return top_scores[:, 0]
