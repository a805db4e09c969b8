import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    nulls_last,
    edge_case_rows,
    random_text,
    words_of,
)
from weirline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from weirline.llm.probminhash import (
    SimilarityConfig,
    probability_jaccard,
    build_shingle_bags,
    compute_signature,
)


def shingles(text: str | None) -> Counter:
    words = words_of(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    if x.keys().isdisjoint(y.keys()):
        return 0.0
    pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in pairs.items())
        for (a, b), n in pairs.items()
        if a and b
    )


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    words = text.split()
    rng = random.Random(str(seed))
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def reference_duplicate_clusters(rows: list[tuple]) -> list[list]:
    bags = [shingles(row[1]) for row in rows]
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (
            clusters[i] is not clusters[j]
            and reference_probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-9
        ):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    return [
        sorted((rows[index][0] for index in members), key=nulls_last)
        for members in set(map(frozenset, clusters))
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Generate edit chains, near-threshold variants, dissimilar texts sharing a passage, duplicates and short texts."""
    texts = [random_text("chain", 150)]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], step, 3))
    texts += [
        apply_random_edits(random_text("cloud", 200), seed, 1 + seed % 5)
        for seed in range(60)
    ]
    texts += [
        f"{random_text('passage', 100)} {random_text(seed, 8 + seed % 40)}"
        for seed in range(70)
    ]
    texts += [random_text("copy", 30)] * 40 + [
        "yes",
        "yes ",
        "yes no",
        "echo " * 50,
        "echo " * 90 + "end",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


@pytest.mark.parametrize(
    "words, vocabulary", [(12, 5000), (400, 5000), (400, 2), (5000, 4)]
)
def test_signatures_approximate_exact_probability_jaccard(words, vocabulary):
    text = random_text(1, words, vocabulary)
    texts = [text, f"{text} {random_text(2, words // 3, vocabulary + 1)}"]
    bags = list(build_shingle_bags(pa.array(texts), 5))
    similarity = probability_jaccard(*bags)
    assert similarity == pytest.approx(
        reference_probability_jaccard(*map(shingles, texts))
    )
    assert np.mean(
        compute_signature(bags[0], 4096) == compute_signature(bags[1], 4096)
    ) == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(tile_texts=4)],
    ids=["whole", "tiled"],
)
def test_clusters_match_all_pairs_reference(spark, likeness):
    rows = make_near_duplicate_rows()
    expected = [
        (doc_id, members[0], len(members), rank == 0)
        for members in reference_duplicate_clusters(rows)
        for rank, doc_id in enumerate(members)
    ]
    assert Counter(
        map(
            tuple,
            find_near_duplicate_clusters(
                create_documents_df(spark, rows), likeness
            ).collect(),
        )
    ) == Counter(expected)


def test_keeps_one_unmodified_row_per_cluster(spark, as_if_large):
    rows = [
        (2, random_text(1, 44)),
        (1, random_text(1, 54)),
        (3, random_text(2, 43)),
        (4, random_text(2, 54)),
        *edge_case_rows(),
    ]
    result_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert_extra_columns_preserved(result_df)
    deduplicated_rows = result_df.select("doc_id", "text").collect()
    assert sorted((row.doc_id for row in deduplicated_rows), key=nulls_last) == [
        -3,
        1,
        3,
        4,
        9001,
        9004,
        9005,
        9005,
        9006,
        None,
    ]
    assert set(map(tuple, deduplicated_rows)) < {row[:2] for row in rows}


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(create_documents_df(spark, [])).collect() == []
