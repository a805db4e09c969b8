"""Tests for the quality classifier. The low-quality texts are deliberately corrupted."""

import re
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from weirline.llm.network import fit_temperature, train_network
from weirline.llm.quality_classifier import score_quality, train_quality_model
from weirline.llm.random_indexing import (
    add_context_vectors,
    learn_word_vectors,
    pool_word_vectors,
)

LABEL_SCHEMA = "doc_id long, quality int"


def text_of(index: int) -> str:
    words = random_text(index, 40 + index % 80, vocabulary=300).split()
    corrupted_texts = {0: "### ".join(words), 1: " ".join(words[:1] * len(words))}
    return corrupted_texts.get(index % 6, " ".join(words))


def test_distributed_word_vectors_match_single_pass(spark):
    texts = [f"the {animal} sleeps" for animal in ("cat", "dog")] * 5 + [
        "rates rose sharply",
        "",
        random_text(1, 500),
    ]
    context_sums = np.zeros((4096, 32), np.int32)
    add_context_vectors(context_sums, pa.array(texts))
    vectors = learn_word_vectors(
        create_documents_df(spark, list(enumerate(texts))), 4096, 32
    )
    assert np.allclose(
        vectors * np.linalg.norm(context_sums, axis=1, keepdims=True),
        context_sums,
        atol=1e-3,
    )
    cat, dog, rose = pool_word_vectors(vectors, pa.array(["cat", "dog", "rose"]))[
        :, :32
    ]
    assert cat @ dog > 0.9 > 0.6 > cat @ rose


def splitmix64(value: int) -> int:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def test_word_vectors_and_pooling_match_reference(spark):
    texts = [*map(text_of, range(12)), "Né, né... (né)"]
    punctuation = re.escape(string.punctuation)
    hashes = [
        [
            xxhash.xxh3_64_intdigest(word.encode())
            for word in re.findall(f"[{punctuation}]+|[^ {punctuation}]+", text)
        ]
        for text in texts
    ]
    context_sums = np.zeros((1 << 16, 16))
    for first, second in (
        pair for word_hashes in hashes for pair in pairwise(word_hashes)
    ):
        for word_hash, neighbour_hash in (
            (first, second),
            (second, splitmix64(splitmix64(first))),
        ):
            for random_bits in (
                splitmix64(neighbour_hash),
                splitmix64(splitmix64(neighbour_hash)),
            ):
                context_sums[word_hash % len(context_sums), random_bits % 16] += (
                    1 if random_bits >= 2**63 else -1
                )
    expected = context_sums / np.maximum(
        np.linalg.norm(context_sums, axis=1, keepdims=True), 1
    )
    vectors = learn_word_vectors(
        create_documents_df(spark, list(enumerate(texts))), *context_sums.shape
    )
    assert np.allclose(vectors, expected, atol=1e-6)

    for features, word_hashes in zip(
        pool_word_vectors(vectors, pa.array(texts)), hashes
    ):
        rows = [word_hash % len(context_sums) for word_hash in word_hashes]
        mean = expected[rows].mean(axis=0)
        log_count = np.log1p(len(rows))
        log_distinct = np.log1p(len(set(rows)))
        expected_features = [
            *mean,
            *expected[rows].std(axis=0),
            np.linalg.norm(mean),
            log_count,
            log_distinct,
            log_count - log_distinct,
        ]
        assert features == pytest.approx(expected_features, abs=1e-3)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = train_network(points[:1000], labels[:1000])
    assert np.mean((network.probabilities(points[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark):
    rows = [(index, text_of(index)) for index in range(600)] + edge_case_rows()
    labels = [(index, int(index % 6 > 1)) for index in range(400)] + [
        (None, 1),
        (3, None),
        (3, 1),
        (77_777, 0),
    ]
    docs_df = create_documents_df(spark, rows)
    result_df = score_quality(
        docs_df,
        train_quality_model(
            docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=300
        ),
    )
    assert_extra_columns_preserved(result_df, "score")
    scored = result_df.select("doc_id", "text", "score", "predicted").collect()
    assert len(scored) == len(rows) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert (
        np.mean(
            [
                row.predicted == (row.doc_id % 6 > 1)
                for row in scored
                if row.doc_id in range(400, 600)
            ]
        )
        > 0.97
    )
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1


def test_score_defaults_to_half_without_training_data(spark):
    empty_df = create_documents_df(spark, [])
    model = train_quality_model(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert score_quality(empty_df, model).collect() == []
    assert {
        row.score
        for row in score_quality(
            create_documents_df(spark, edge_case_rows()), model
        ).collect()
    } == {0.5}
