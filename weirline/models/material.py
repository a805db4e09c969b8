"""Classify the water type from a sample's chemistry to flag samples that may be mislabelled.

The classifier is Gaussian naive Bayes on log concentrations. Training takes one aggregation, missing
measurements are omitted from the likelihood, and the result doesn't depend on how the rows are partitioned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.analysis.samples import MATRIX_KEY
from weirline.analysis.selection import PARAMETERS
from weirline.functions.building import total

_LINEAR_SCALE_PARAMETERS = ("ph", "temperature")

# Model parameters are rounded to this many decimals to mask floating-point differences from summation order.
_DECIMALS = 8
_MIN_VARIANCE = 1e-4


def has_nutrients_and_chloride() -> Column:
    """Return whether a sample-matrix row has positive values for the three strongest predictors of water type."""
    return (F.col("ammonia") > 0) & (F.col("nitrate") > 0) & (F.col("chloride") > 0)


def _log_transform_features(samples: DataFrame) -> DataFrame:
    return samples.withColumns(
        {
            name: F.log(name)
            for name in PARAMETERS
            if name not in _LINEAR_SCALE_PARAMETERS
        }
    )


def _moments(name: str) -> Column:
    return F.struct(
        F.count(name).alias("n"),
        F.avg(name).alias("mean"),
        F.var_pop(name).alias("variance"),
    ).alias(name)


def _smoothed_moments(name: str) -> Column:
    """Return a class's mean and variance, smoothed with one pooled pseudo-observation so that rare classes are usable."""
    global_window = Window.partitionBy()
    n, mean, variance = (
        F.coalesce(F.col(name)[field], F.lit(0)) for field in ("n", "mean", "variance")
    )
    first_moment, second_moment = (
        (
            n * moment
            + F.try_divide(
                F.sum(n * moment).over(global_window), F.sum(n).over(global_window)
            )
        )
        / (n + 1)
        for moment in (mean, variance + mean * mean)
    )
    smoothed_variance = F.greatest(
        second_moment - first_moment * first_moment, F.lit(_MIN_VARIANCE)
    )
    return F.struct(
        F.round(first_moment, _DECIMALS).alias("mean"),
        F.round(smoothed_variance, _DECIMALS).alias("variance"),
    ).alias(name)


def fit_materials(samples: DataFrame) -> DataFrame:
    """Fit the model: a small table with each water type's `log_prior` and per-measurement mean and variance."""
    moments_df = (
        _log_transform_features(samples)
        .groupBy("material")
        .agg(F.count("*").alias("samples"), *map(_moments, PARAMETERS))
    )
    return moments_df.select(
        "material",
        F.log("samples").alias("log_prior"),
        *map(_smoothed_moments, PARAMETERS)
    )


def _log_likelihood(kind: Column) -> Column:
    def feature_log_likelihood(name: str) -> Column:
        mean = kind[name]["mean"]
        variance = kind[name]["variance"]
        return F.coalesce(
            -((F.col(name) - mean) ** 2 / variance + F.log(variance)) / 2, F.lit(0.0)
        )

    return kind["log_prior"] + total(map(feature_log_likelihood, PARAMETERS))


def predict_materials(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each sample's most likely water type, with its probability as `confidence`."""
    class_params = model.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()
    features_df = (
        _log_transform_features(samples)
        .withColumn("kinds", class_params)
        .filter(F.size("kinds") > 0)
    )
    scored_df = features_df.withColumn("scores", F.transform("kinds", _log_likelihood))
    max_score = F.array_max("scores")
    normaliser = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    predicted = F.element_at(
        "kinds.material", F.array_position("scores", max_score).cast("int")
    )
    confidence = F.round(1 / normaliser, _DECIMALS)
    return scored_df.select(
        *MATRIX_KEY,
        predicted.alias("predicted_material"),
        confidence.alias("confidence")
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of scored samples and the fraction predicted as their recorded material."""
    is_correct = (F.col("predicted_material") == F.col("material")).cast("double")
    return predictions.agg(
        F.count("*").alias("scored_samples"), F.avg(is_correct).alias("accuracy")
    )
