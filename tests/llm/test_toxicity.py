"""Tests for the toxicity classifier. Made-up nonsense words are used in place of real insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from tests.rows import table
from weirline.llm import convolution, toxicity
from weirline.llm.convolution import (
    EMBEDDING_DIM,
    FILTERS_PER_WIDTH,
    KERNEL_WIDTHS,
    ConvNet,
    Hashed,
    train_conv_net,
)
from weirline.llm.toxicity import (
    calibrate_thresholds,
    score_toxicity,
    train_toxicity_model,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def embed_in_random_text(seed, phrase: str, n_words: int = 30) -> str:
    return f"{random_text((seed, 0), seed % n_words, 300)} {phrase} {random_text((seed, 1), n_words - seed % n_words, 300)}"


@pytest.fixture(scope="module")
def random_net() -> ConvNet:
    hashed = Hashed.of(pa.array([random_text(0, 400, 40)] * 3))
    rng = np.random.default_rng(0)
    net = train_conv_net([hashed], np.array([0, 1, 1]), steps=1)
    active_masks = ((layer != 0) | (layer.ndim == 1) for layer in net[1:])
    return ConvNet(
        net.buckets, *(rng.normal(0, 0.15, mask.shape) * mask for mask in active_masks)
    )


def reference_probability(net: ConvNet, text: str) -> float:
    """Compute the network's output probability with explicit loops over words, filters and positions."""
    word_vectors = [
        net.embeddings[net.rows_of(Hashed.of(pa.array([word])))[0]].sum(axis=0)
        for word in text.split()
    ]
    logit = net.output_bias[0]
    for index, width in enumerate(np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)):
        kernel = net.filters[index].reshape(-1, EMBEDDING_DIM)[:width]
        responses = (
            sum(weights @ vector for weights, vector in zip(kernel, word_vectors[pos:]))
            for pos in range(len(word_vectors) + 1)
        )
        logit += net.output[index] * max(max(responses) + net.filter_bias[index], 0)
    return 1 / (1 + np.exp(-logit))


def test_network_matches_reference_convolution_across_chunks(random_net, monkeypatch):
    monkeypatch.setattr(convolution, "_POSITIONS_AT_ONCE", 7)
    texts = [random_text(index, index, 50) for index in (0, 1, 2, 6, 7, 8, 40)]
    expected = [reference_probability(random_net, text) for text in texts]
    assert random_net.probabilities(
        pa.array([text.upper() for text in texts])
    ) == pytest.approx(expected)
    assert len(set(expected)) == len(texts)


def test_gradients_match_finite_differences(random_net):
    text = random_text(5, 25, 40)
    rng = np.random.default_rng(1)
    hashed = Hashed.of(pa.array([text]))
    layer_grads, row_indices, row_grads = random_net.gradients(
        random_net.rows_of(hashed)[hashed.text(0)], 1.0
    )
    embedding_grads = np.zeros_like(random_net.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    for name, gradient in zip(ConvNet._fields[1:], [embedding_grads, *layer_grads]):
        layer = getattr(random_net, name)
        delta = rng.normal(0, 1e-7, layer.shape) * (layer != 0)
        before, after = (
            reference_probability(random_net._replace(**{name: weights}), text)
            for weights in (layer, layer + delta)
        )
        assert np.log(before / after) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words():
    phrases = ["grob snark", "snark and also then grob"]
    texts = pa.array(
        [embed_in_random_text(index, phrases[index % 2]) for index in range(700)]
    )
    labels = 1 - np.arange(700) % 2
    net = train_conv_net([Hashed.of(texts[:600])], labels[:600])
    assert ((net.probabilities(texts[600:]) >= 0.5) == labels[600:]).mean() >= 0.95


def test_calibrated_thresholds_maximise_f1_per_language(spark):
    rng = random.Random(3)
    class_means = {"en": (0.2, 0.8), "de": (0.5, 0.7), "fr": (0.0, 0.15)}
    rows = [
        (language, label, round(min(max(rng.gauss(mean, 0.08), 0), 1), 2))
        for language, means in class_means.items()
        for label, mean in enumerate(means)
        for _ in range(80)
    ]

    def threshold_sort_key(language: str, percent: int) -> tuple:
        flagged = [
            label
            for row_language, label, score in rows
            if row_language == language and score >= percent / 100
        ]
        return 2 * sum(flagged) / (len(flagged) + 80), -abs(percent - 30), -percent

    expected = [
        (
            language,
            max(
                range(1, 100), key=lambda percent: threshold_sort_key(language, percent)
            )
            / 100,
        )
        for language in class_means
    ]
    ineligible_rows = [
        ("es", 1, 0.9),
        *[("es", 0, 0.5), (None, 0, 0.5), (None, 1, 0.9)] * 20,
    ]
    scored_df = table(
        spark, "language string, label int, score double", rows + ineligible_rows
    )
    assert_rows_equal(calibrate_thresholds(scored_df, 0.3, 5), expected)


def test_scores_unlabelled_and_edge_case_rows_on_full_text(spark, either_route):
    insults = ["Zorblat!", "zorblatted", "fnarg, fnarg"]
    rows = [
        (
            index,
            embed_in_random_text(index, insults[index % 3] * (index % 4 == 0)),
            "ab"[index % 7 % 2],
        )
        for index in range(500)
    ]
    trailing_insult_row = (600, random_text("late", 50_000, 300) + " ZORBLATS")
    docs_df = create_documents_df(
        spark,
        [
            *rows,
            trailing_insult_row,
            (601, rows[0][1], "unheard of"),
            *edge_case_rows(),
        ],
    )
    labels = [
        *((index, int(index % 4 == 0)) for index in range(400)),
        (0, 0),
        (None, 1),
        (1, None),
        (7777, 1),
    ]
    model = train_toxicity_model(
        docs_df, table(spark, LABEL_SCHEMA, labels), language="source"
    )
    scored_df = score_toxicity(docs_df, model, language="source")
    assert_extra_columns_preserved(scored_df, "score")

    results = scored_df.collect()
    by_id = {row.doc_id: row for row in results}
    assert len(results) == docs_df.count()
    assert {row.language for row in model.language_thresholds.rows.collect()} == {*"ab"}
    assert all(
        by_id[index].predicted == by_id[index].flagged == (index % 4 == 0)
        for index in range(400, 500)
    )
    assert (
        by_id[600].predicted == 1
        and by_id[601].score == by_id[0].score
        and by_id[601].language_threshold == 0.3
    )
    assert by_id[9001].score == by_id[9002].score == by_id[9003].score < 0.3


def test_training_sample_respects_limits_and_retains_minority_class(spark, monkeypatch):
    sample_counts = {}

    def train_spy(parts, labels, seed):
        sample_counts.update(examples=len(labels), toxic=labels.sum())
        return train_conv_net(parts, labels, 1, seed)

    monkeypatch.setattr(toxicity, "train_conv_net", train_spy)
    docs_df = create_documents_df(
        spark,
        [(index, str(index).zfill(10 if index < 30 else 100)) for index in range(600)]
        * 2,
    )
    labels_df = table(
        spark, LABEL_SCHEMA, [(index, int(index < 30)) for index in range(600)]
    )
    train_toxicity_model(
        docs_df, labels_df, language=None, max_examples=36, max_bytes=3200
    )
    assert sample_counts == {"examples": 18 + 16, "toxic": 18}


def test_score_defaults_to_half_without_training_data(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), table(spark, LABEL_SCHEMA, []), language=None
    )
    assert {
        row.score
        for row in score_toxicity(
            create_documents_df(spark, edge_case_rows()), model, None
        ).collect()
    } == {0.5}
    assert score_toxicity(create_documents_df(spark, []), model, None).collect() == []
