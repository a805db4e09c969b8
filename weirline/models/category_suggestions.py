"""Suggest workbook categories for new analytes using a classifier trained on reviewed analyte names.

Substrings such as '-mycin' and 'chloro-' indicate a chemical's family, so the model is multinomial
naive Bayes over character n-grams. Training only aggregates counts, which makes it deterministic.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.operators.categories import category_lookup, with_test_key
from weirline.scaling.execution import materialise

_NGRAM_LENGTHS = (3, 4, 5)
_NUM_HASHED_FEATURES = 1 << 14


def _char_ngrams(key: Column) -> Column:
    padded = F.concat(F.lit(" "), key, F.lit(" "))
    return F.concat(
        *(
            F.regexp_extract_all(padded, F.lit(f"(?=(.{{{length}}}))"), 1)
            for length in _NGRAM_LENGTHS
        )
    )


def fit_categories(labelled_df: DataFrame) -> PipelineModel:
    """Train a classifier that predicts `category` from the text of `test_key`."""
    stages = [
        StringIndexer(
            inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.5),
    ]
    return Pipeline(stages=stages).fit(
        labelled_df.withColumn("grams", _char_ngrams(F.col("test_key")))
    )


def predict_categories(keys_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `suggested_category` and its `confidence` to rows with a `test_key`."""
    indexer, hashing_tf, classifier = model.stages
    scored_df = classifier.transform(
        hashing_tf.transform(
            keys_df.withColumn("grams", _char_ngrams(F.col("test_key")))
        )
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested_category", labels=indexer.labels
    )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return label_decoder.transform(scored_df).select(
        *keys_df.columns, "suggested_category", confidence
    )


def suggest_categories(workbook: DataFrame, observed_df: DataFrame) -> DataFrame:
    """Suggest a category for each `test_name` in `observed_df` that the workbook doesn't categorise.

    Three sixteenths of the workbook's keys, chosen by hash, are held out of training and also
    scored, so that reviewers can assess the accuracy of the suggestions.
    """
    observed_keys = with_test_key(observed_df.select("test_name").distinct()).select(
        "test_key"
    )
    combined_df = category_lookup(workbook).unionByName(
        observed_keys, allowMissingColumns=True
    )
    keys_df = combined_df.groupBy("test_key").agg(F.max("category").alias("category"))
    is_held_out = F.substring(F.sha2("test_key", 256), 1, 1).isin("0", "1", "2")
    origin = F.when(F.isnull("category"), "new").when(is_held_out, "held_out")
    keys_df = materialise(keys_df.withColumn("origin", origin)).filter(
        F.col("test_key") != ""
    )

    training_df = keys_df.filter(F.isnull("origin"))
    inference_df = keys_df.filter(F.isnotnull("origin")).select(
        "test_key", "origin", F.col("category").alias("reviewed_category")
    )
    if training_df.isEmpty():
        return inference_df.limit(0).withColumns(
            {"suggested_category": F.lit(""), "confidence": F.lit(0.0)}
        )
    return predict_categories(inference_df, fit_categories(training_df))
