"""A quality classifier: a small calibrated neural network over pooled random-indexing vectors."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.arrays import rebatch_by_size
from weirline.llm.columns import AliasedTable
from weirline.llm.network import MLPClassifier, train_network
from weirline.llm.random_indexing import (
    learn_word_vectors,
    pool_word_vectors,
    pooled_feature_count,
)
from weirline.scaling.execution import materialise


class QualityModel(NamedTuple):
    """The broadcast word vectors, whose size is independent of the corpus, and the classifier trained on them."""

    vectors: Broadcast
    network: MLPClassifier


def _apply_to_pooled_features(
    text: Column,
    vectors: Broadcast,
    transform: Callable[[np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    @F.arrow_udf(return_type)
    def pool_and_transform(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                transform(pool_word_vectors(vectors.value, batch["text"]))
                for batch in batches
            ]
        )

    # Mark the UDF as nondeterministic so that Spark doesn't evaluate it again for a filter on the result.
    return pool_and_transform.asNondeterministic()(text)


def _serialize_features(features: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in features], pa.binary())


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train word vectors on all texts, and the classifier on at most `max_examples` labelled texts, sampled by hash.

    `labels` has `doc_id` and a `quality` of 0 or 1. Labels with a null or without a matching document are ignored, and
    multiple labels for one ID are averaged. Features are derived from the text only. With no training examples, the
    model scores every text 0.5.
    """
    aliased = AliasedTable(docs)
    texts_df = aliased.rows.select(
        aliased.doc_id.alias("doc_id"), aliased.text.alias("text")
    )
    vectors = learn_word_vectors(texts_df)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)

    valid_labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("double")
    ).dropna()
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.avg("quality").alias("label")
    )
    matched_df = mean_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
    hash_order = F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    sample_df = texts_df.join(
        F.broadcast(materialise(matched_df.orderBy(*hash_order).limit(max_examples))),
        "doc_id",
    )
    features_df = sample_df.withColumn(
        "features",
        _apply_to_pooled_features(
            F.col("text"), vectors_bc, _serialize_features, "binary"
        ),
    ).drop("text")
    # One ID can have multiple texts, so apply the limit again after the join.
    examples = (
        features_df.distinct()
        .orderBy(*hash_order, "features")
        .limit(max_examples)
        .collect()
    )

    features = np.frombuffer(
        b"".join(row.features for row in examples), np.float32
    ).reshape(-1, pooled_feature_count(vectors))
    return QualityModel(
        vectors_bc,
        train_network(features, np.array([row.label for row in examples]), seed=seed),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (probability that the full text is high quality) and `predicted` (1 if score >= `threshold`, else 0).

    Null and blank texts are scored as texts with no words. Identical texts get identical scores. No shuffle is needed.
    """
    aliased = AliasedTable(docs)
    network = model.network

    def predict_probabilities(features: np.ndarray) -> pa.Array:
        # Round away floating-point differences that can depend on the batch size.
        return pa.array(network.probabilities(features).round(9), pa.float64())

    scored_df = aliased.rows.withColumn(
        "score",
        _apply_to_pooled_features(
            aliased.text, model.vectors, predict_probabilities, "double"
        ),
    )
    return aliased.restore(
        scored_df, score="score", predicted=(F.col("score") >= threshold).cast("int")
    )
