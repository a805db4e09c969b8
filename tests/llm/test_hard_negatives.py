import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.rows import table
from weirline.llm.angles import compute_angles, fit_directions, score_bounds
from weirline.llm.hard_negatives import mine_hard_negatives, find_top_k_candidates

IS_ANCHOR = "vec_id % 5 = 0"


def embeddings(spark, rows):
    df = table(spark, "vec_id long, embedding array<double>, label int", rows)
    return df.select(
        "*",
        *(
            F.lit("own").alias(name)
            for name in ("id", "score", "is_anchor", "vector", "a.b")
        )
    )


def make_clustered_vectors(count: int, dim: int, noise_std: float) -> np.ndarray:
    rng = np.random.default_rng(count)
    return rng.normal(size=(8, dim))[rng.integers(8, size=count)] + rng.normal(
        0, noise_std, (count, dim)
    )


def reference_triplets(rows: list[tuple]) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[anchor], vectors[vec_id]))
            for vec_id in vectors
        }
        ranked = sorted(
            set(vectors) - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for pos_id in [vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]][
            :5
        ]:
            candidates = (
                vec_id
                for vec_id in ranked
                if 50 * scores[pos_id] <= 100 * scores[vec_id] <= 95 * scores[pos_id]
            )
            negatives = [
                vec_id for vec_id in candidates if labels[vec_id] != labels[anchor]
            ][:3]
            triplets += [
                (anchor, pos_id, rank, neg_id, scores[pos_id], scores[neg_id])
                for rank, neg_id in enumerate(negatives, 1)
            ]
    return triplets


def get_anchor_score_bounds(
    vectors: np.ndarray, anchor: int, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    angles = compute_angles(directions, vectors)
    norms = np.linalg.norm(vectors, axis=1)
    return score_bounds(angles[anchor], norms[anchor], angles.T, norms)


@pytest.mark.parametrize(
    "width, size", [(1, 3), (2, 10**8), (3, 5), (64, 300), (700, 10**6)]
)
def test_score_bounds_hold_for_parallel_opposite_and_zero_vectors(width, size):
    base_vectors = np.random.default_rng(width).integers(-size, size + 1, (40, width))
    vectors = np.concatenate(
        [
            base_vectors,
            -base_vectors,
            3 * base_vectors,
            base_vectors + 1,
            0 * base_vectors,
        ]
    )
    directions = fit_directions(base_vectors[:4], 16)
    for anchor in range(0, len(vectors), 3):
        lower, upper = get_anchor_score_bounds(vectors, anchor, directions)
        scores = vectors @ vectors[anchor]
        assert (lower <= scores).all() and (scores <= upper).all()


def test_top_k_search_prunes_most_clustered_vectors():
    vectors = np.floor(256 * make_clustered_vectors(4000, 32, 0.05)).astype(np.int64)
    candidates = find_top_k_candidates(
        *get_anchor_score_bounds(vectors, 0, fit_directions(vectors, 16)),
        [(-(10**15), 10**15)],
        5
    )
    assert (
        set(np.argsort(-vectors @ vectors[0])[:5]) <= set(candidates)
        and len(candidates) < len(vectors) / 4
    )


@pytest.mark.parametrize("shard_rows, factor", [(None, 1), (60, 10**4)])
def test_triplets_match_brute_force_reference(spark, shard_rows, factor):
    vectors = (
        make_clustered_vectors(600, 6, 0.4)
        * np.random.default_rng(0).uniform(0.2, 2, (600, 1))
        * factor
    )
    vectors[::3], vectors[::37] = vectors[1], 0
    rows = [
        (index - 50, vector.tolist(), min(index % 7, 3))
        for index, vector in enumerate(vectors)
    ]
    triplets_df = mine_hard_negatives(
        embeddings(spark, rows), F.expr(IS_ANCHOR), shard_rows=shard_rows
    )
    assert_rows_equal(triplets_df, reference_triplets(rows))


def test_score_range_is_inclusive_and_invalid_rows_are_ignored(spark):
    def make_row(vec_id: int, label: int, *components: int) -> tuple:
        return vec_id, [component / 256 for component in components], label

    valid_rows = [
        make_row(0, 0, 1, 0),
        make_row(1, 0, 100, 7, 7),
        make_row(2, 0, -9),
        make_row(3, 0),
        make_row(4, 1),
    ]
    valid_rows += [
        make_row(6 + index, 1, score) for index, score in enumerate((49, 50, 95, 96))
    ]
    invalid_rows = [
        (11, None, 1),
        (12, [0.3], None),
        (None, [0.3], 1),
        make_row(7, 2, 60),
        *valid_rows,
    ]
    invalid_rows += [
        (20 + index, [0.3, value], 1)
        for index, value in enumerate((None, math.nan, -math.inf, 1e300))
    ]
    triplets_df = mine_hard_negatives(
        embeddings(spark, valid_rows + invalid_rows), F.expr(IS_ANCHOR)
    )
    assert_rows_equal(
        triplets_df, [(0, 1, 1, 8, 100, 95), (0, 1, 2, 7, 100, 50), (0, 3, 1, 4, 0, 0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(5, [], 0)]])
def test_returns_no_triplets_without_anchors_or_positives(spark, rows):
    triplets_df = mine_hard_negatives(embeddings(spark, rows), F.expr(IS_ANCHOR))
    assert triplets_df.collect() == [] and len(triplets_df.columns) == 6
