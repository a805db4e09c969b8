"""Bounds on inner products from the angles that two vectors make with the same reference directions.

Angles obey the triangle inequality. If two vectors make the angles a and b with a direction, the angle between them
is at least |a - b| and at most min(a + b, 2 pi - a - b).
"""

import numpy as np
import pyarrow as pa

from weirline.llm.arrays import concat_ranges

# Widens both ends of a cosine interval. The rounding error of a stored angle is less than a tenth of this.
_TOLERANCE = 1e-4

_KMEANS_ITERATIONS = 10


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of at most `width` numbers to the rows of a zero-padded matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros(len(lists) * width, values.dtype)
    matrix[concat_ranges(np.arange(len(lists)) * width, lengths)] = values
    return matrix.reshape(len(lists), width)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fit_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit `count` unit centroids to a sample with spherical k-means. The bounds hold for any choice of directions."""
    points = _l2_normalise(sample)
    centroids = _l2_normalise(
        np.random.default_rng(0).normal(size=(count, sample.shape[1]))
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalise(sums), centroids
        )
    return centroids


def compute_angles(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the angles to each direction, one row per vector. A zero vector gets right angles."""
    return np.arccos(np.clip(_l2_normalise(vectors) @ directions.T, -1, 1)).astype(
        np.float32
    )


def score_bounds(
    query_angles: np.ndarray, query_norm: float, angles: np.ndarray, norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer lower and upper bounds on a query's inner products with vectors, one per column of `angles`."""
    min_angle = np.abs(angles - query_angles[:, None]).max(axis=0)
    min_opposite_angle = np.abs(angles - (np.pi - query_angles)[:, None]).max(axis=0)
    norm_products = query_norm * norms
    return np.floor(
        norm_products * -(np.cos(min_opposite_angle) + _TOLERANCE)
    ), np.ceil(norm_products * (np.cos(min_angle) + _TOLERANCE))
