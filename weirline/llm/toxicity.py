"""Toxicity classification with a single multilingual convolutional network and per-language thresholds."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.arrays import rebatch_by_size
from weirline.llm.columns import AliasedTable, deduplicate_by_key
from weirline.llm.convolution import ConvNet, Hashed, train_conv_net
from weirline.scaling.execution import checkpoint_scope, materialise
from weirline.scaling.joins import LookupTable, bloom_prefilter, salted_join

# Candidate thresholds are multiples of 1 / _TRAINING_STEPS.
_TRAINING_STEPS = 100
_CALIBRATION_STRIDE = 5

# A single example may use at most 1 / _MIN_EXAMPLES of the sample's byte budget.
_MIN_EXAMPLES = 32


class ToxicityModel(NamedTuple):
    """The broadcast network parameters (bounded in size), the default threshold and the per-language thresholds."""

    network: Broadcast
    threshold: float
    language_thresholds: LookupTable


def _toxicity_score(text: Column, network: Broadcast) -> Column:
    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        net = ConvNet(*network.value)
        batches = rebatch_by_size([pa.record_batch({"text": texts})])
        # Round away floating-point noise, which can vary with the batch size of the matrix multiplication.
        return pa.array(
            np.concatenate(
                [net.probabilities(batch["text"]) for batch in batches]
            ).round(9)
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the result.
    return probability.asNondeterministic()(F.make_valid_utf8(text))


def _language_column(source: AliasedTable, column: str | None) -> Column:
    return (source[column] if column else F.lit(None)).cast("string").alias("language")


def _sample_training_examples(
    df: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample distinct labelled texts by hash. Each class gets half of each limit, to preserve the minority class."""
    df = df.withColumn("lot", F.xxhash64(F.lit(seed), "text"))
    label = F.col("label")
    sizes = df.select("doc_id", "lot", F.octet_length("text").alias("size")).distinct()
    labelled = sizes.filter(F.col("size") <= max_bytes // _MIN_EXAMPLES).join(
        labels, "doc_id"
    )
    texts = materialise(
        labelled.groupBy("lot", "size").agg(
            F.round(F.avg(label)).cast("int").alias("label")
        )
    )
    non_toxic, toxic = (
        texts.filter(label == value).orderBy("lot").limit(max_examples // 2)
        for value in (0, 1)
    )
    running_bytes = F.sum("size").over(Window.partitionBy(label).orderBy("lot"))
    sample = materialise(
        non_toxic.union(toxic)
        .withColumn("through", running_bytes)
        .filter(F.col("through") <= max_bytes // 2)
    )
    examples = deduplicate_by_key(df.join(F.broadcast(sample), "lot"), "lot", label)
    return examples.select(
        "lot", label, F.make_valid_utf8("text").alias("text")
    ).toArrow()


def calibrate_thresholds(
    scored: DataFrame, default_threshold: float, min_examples: int
) -> DataFrame:
    """Return the `language_threshold` that maximises F1 per language, given `language`, `label` and `score` rows.

    Ties go to the threshold closest to `default_threshold`, then to the lower one. A language needs `min_examples` of
    each class. Rows are pre-aggregated by score before the shuffle, so the input may be arbitrarily skewed by language.
    """
    step, label = F.col("step"), F.col("label")
    score_bucket = (
        F.floor(F.col("score").cast("decimal(10, 9)") * _TRAINING_STEPS)
        .cast("int")
        .alias("reached")
    )
    counts = (
        scored.filter(F.isnotnull("language"))
        .groupBy("language", "label", score_bucket)
        .count()
    )
    candidates = counts.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_TRAINING_STEPS - 1)))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_flagged = F.col("reached") >= step
    f1 = F.try_divide(
        2 * count_where(is_flagged & (label == 1)),
        count_where(is_flagged) + count_where(label == 1),
    )
    support = F.least(count_where(label == 0), count_where(label == 1))
    metrics = candidates.groupBy("language", "step").agg(
        f1.alias("f1"), support.alias("support")
    )
    sort_order = (
        F.desc("f1"),
        F.abs(step - round(default_threshold * _TRAINING_STEPS, 6)),
        step,
    )
    best = deduplicate_by_key(
        metrics.filter(F.col("support") >= min_examples), "language", *sort_order
    )
    return best.select("language", (step / _TRAINING_STEPS).alias("language_threshold"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    language: str | None = "lang",
    threshold: float = 0.3,
    max_examples: int = 20_000,
    max_bytes: int = 32 << 20,
    min_language_examples: int = 5,
    seed: int = 0,
) -> ToxicityModel:
    """Train the network on an 80% split of the labels and calibrate per-`language` thresholds on the holdout set.

    Training uses a sample of untruncated texts, capped by `max_examples` and `max_bytes`, with words as the only input.
    `labels` has `doc_id` and `toxic` (0 or 1). Labels with nulls or no matching document are ignored. An id is toxic if
    any of its labels is, and duplicate texts become one example with the majority label. With no examples, every text
    scores 0.5. A language with fewer than `min_language_examples` of either class falls back to `threshold`.
    """
    source = AliasedTable(docs)
    id_cols = source.doc_id.alias("doc_id"), source.key.alias("doc")
    df = source.rows.select(
        *id_cols, source.text.alias("text"), _language_column(source, language)
    )
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("double") > 0).alias("toxic")
    ).dropna()
    is_holdout = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), _CALIBRATION_STRIDE) == 0
    with checkpoint_scope(docs.sparkSession) as retain:
        doc_labels = materialise(
            valid_labels.groupBy("doc_id").agg(
                F.max("toxic").cast("int").alias("label")
            )
        )
        examples = _sample_training_examples(
            df, doc_labels.filter(~is_holdout), max_examples, max_bytes, seed
        ).sort_by("lot")
        hashed_batches = [
            Hashed.of(batch["text"]) for batch in rebatch_by_size(examples.to_batches())
        ]
        net = train_conv_net(hashed_batches, examples["label"].to_numpy(), seed=seed)
        network = docs.sparkSession.sparkContext.broadcast(tuple(net))

        holdout_labels = doc_labels.filter(is_holdout)
        id_hash = F.xxhash64("doc_id")
        candidates = bloom_prefilter(df, id_hash, holdout_labels.select(id_hash))
        scores = materialise(
            candidates.select(
                "doc_id",
                "language",
                _toxicity_score(F.col("text"), network).alias("score"),
            )
        )
        scored = salted_join(scores, holdout_labels, ["doc_id"], "inner")
        thresholds = retain(
            calibrate_thresholds(scored, threshold, min_language_examples)
        )
    return ToxicityModel(network, threshold, LookupTable(thresholds))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, language: str | None = "lang"
) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, which depends only on the text, and two predictions derived from it.

    `predicted` is 1 if the score is at least the model's default threshold, and 0 otherwise. `flagged` is true if it is
    at least `language_threshold`, which falls back to the default for null or unknown languages. Texts are processed
    in chunks without truncation. Null and blank texts are scored as having no words, and equal texts get equal scores.
    """
    source, score = AliasedTable(docs), F.col("score")
    df = model.language_thresholds.join_to(
        source.rows.select("*", _language_column(source, language)), ["language"]
    )
    effective_threshold = F.coalesce("language_threshold", F.lit(model.threshold))
    return source.restore(
        df.withColumn("score", _toxicity_score(source.text, model.network)),
        score=score,
        predicted=(score >= model.threshold).cast("int"),
        language_threshold=effective_threshold,
        flagged=score >= effective_threshold,
    )
