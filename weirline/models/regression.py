"""Least-squares models fitted from covariances, which take one partial aggregation regardless of row count."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.analysis.samples import MATRIX_KEY
from weirline.analysis.selection import is_parameter, is_plausible
from weirline.functions.building import total
from weirline.scaling.execution import filter_without_pushdown

_RADIANS_PER_DAY = 2 * math.pi / 365.25
_MID_JULY_RADIANS = 196 * _RADIANS_PER_DAY

# Predictor standard deviations and correlation-matrix eigenvalues below this are treated as floating-point noise.
_SINGULARITY_TOLERANCE = 1e-12


def fit_seasonal_temperature(
    records: DataFrame, min_records: int = 12, min_months: int = 6
) -> DataFrame:
    """Fit an annual sinusoid to the water temperature at each sampling point with enough records and distinct months."""
    is_valid = (
        is_plausible()
        & is_parameter("temperature")
        & F.isnull("qualifier")
        & F.isnotnull("point_code")
    )
    angle = F.dayofyear("sampled_at") * _RADIANS_PER_DAY
    month_bit = F.expr("shiftleft(1, month(sampled_at))")
    readings_df = filter_without_pushdown(records, is_valid).withColumns(
        {"s": F.sin(angle), "c": F.cos(angle), "y": F.col("result_value")}
    )
    moments_df = readings_df.groupBy("point_code").agg(
        F.count("*").alias("row_count"),
        F.bit_count(F.bit_or(month_bit)).alias("months"),
        *(F.avg(name).alias(name) for name in "scy"),
        *(
            F.covar_pop(left, right).alias(left + right)
            for left, right in combinations_with_replacement("scy", 2)
        ),
    )
    s, c, y, ss, sc, sy, cc, cy, yy = map(
        F.col, ("s", "c", "y", "ss", "sc", "sy", "cc", "cy", "yy")
    )
    determinant = ss * cc - sc * sc
    sin_coef = F.try_divide(sy * cc - cy * sc, determinant)
    cos_coef = F.try_divide(cy * ss - sy * sc, determinant)
    intercept = y - sin_coef * s - cos_coef * c
    return moments_df.filter(
        (F.col("row_count") >= min_records) & (F.col("months") >= min_months)
    ).select(
        "point_code",
        "row_count",
        intercept.alias("mean_level"),
        F.hypot(sin_coef, cos_coef).alias("amplitude"),
        (
            intercept
            + sin_coef * math.sin(_MID_JULY_RADIANS)
            + cos_coef * math.cos(_MID_JULY_RADIANS)
        ).alias("july_level"),
        F.sqrt(F.greatest(yy - sin_coef * sy - cos_coef * cy, F.lit(0.0))).alias(
            "rmse"
        ),
    )


def _predictors() -> list[Column]:
    return [F.log("chloride"), F.log("chloride") ** 2, F.log("calcium")]


def has_ions_and_conductivity() -> Column:
    """Return whether a sample-matrix row has positive values for all measurements the conductivity model needs."""
    return (
        (F.col("conductivity") > 0) & (F.col("chloride") > 0) & (F.col("calcium") > 0)
    )


def _has_full_rank(covariance: np.ndarray) -> bool:
    stddevs = np.sqrt(np.maximum(np.diag(covariance), 0))
    if stddevs.min() < _SINGULARITY_TOLERANCE:
        return False
    return (
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        > _SINGULARITY_TOLERANCE
    )


def fit_conductivity(samples: DataFrame) -> DataFrame:
    """Regress log conductivity on log chloride, its square and log calcium.

    The model is a table of `intercept`, `slopes` and `training_rows`. It has one row, or none if the fit isn't unique.
    """
    variables = [*_predictors(), F.log("conductivity")]
    covariance_expr = F.array(
        *(
            F.array(*(F.covar_pop(left, right) for right in variables))
            for left in variables
        )
    )
    row_count, means, covariance = samples.agg(
        F.count("*"), F.array(*map(F.avg, variables)), covariance_expr
    ).first()
    covariance = np.array(covariance, dtype=float)

    has_unique_fit = row_count >= len(variables) and _has_full_rank(
        covariance[:-1, :-1]
    )
    slopes = (
        np.linalg.solve(covariance[:-1, :-1], covariance[:-1, -1])
        if has_unique_fit
        else np.zeros(len(variables) - 1)
    )
    intercept = float(means[-1] - slopes @ means[:-1]) if has_unique_fit else 0.0
    return samples.sparkSession.range(int(has_unique_fit), numPartitions=1).select(
        F.lit(intercept).alias("intercept"),
        F.lit(slopes.tolist()).alias("slopes"),
        F.lit(row_count).cast("long").alias("training_rows"),
    )


def predict_conductivity(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Compare each sample's measured and predicted conductivity. A ratio far from 1 suggests sensor drift."""
    model_params = F.col("model")
    terms = (
        predictor * model_params["slopes"][index]
        for index, predictor in enumerate(_predictors())
    )
    predicted = F.exp(model_params["intercept"] + total(terms))
    return (
        samples.withColumn("model", model.select(F.struct("*")).scalar())
        .filter(model_params.isNotNull())
        .select(
            *MATRIX_KEY,
            "conductivity",
            predicted.alias("predicted_conductivity"),
            F.try_divide("conductivity", predicted).alias("measured_ratio"),
            model_params["training_rows"].alias("training_rows"),
        )
    )
