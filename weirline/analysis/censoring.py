"""Estimators for censored data, which treat a result such as '<3' as a bound rather than an exact measurement."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.analysis.selection import MEASURE_KEY, is_plausible
from weirline.functions.building import all_not_null, first_match
from weirline.functions.parsing import LOWER_BOUND_QUALIFIERS, UPPER_BOUND_QUALIFIERS
from weirline.functions.units import round_significant
from weirline.scaling.execution import filter_without_pushdown
from weirline.scaling.fitting import IterativeFit, fit_groups
from weirline.scaling.groups import GroupOps, apply_by_group_size

MIN_EXACT_ROWS = 20
MIN_EXACT_RATIO = 1.001

_EXACT, _BELOW, _ABOVE = 0, 1, -1
_MAX_STEPS = 200


def _censoring_side() -> Column:
    """Return whether the true value is at, below or above the result, or null for an unrecognised qualifier."""
    qualifier = F.coalesce("qualifier", F.lit("="))
    return first_match(
        [
            (qualifier == "=", _EXACT),
            (qualifier.isin(*UPPER_BOUND_QUALIFIERS), _BELOW),
            (qualifier.isin(*LOWER_BOUND_QUALIFIERS), _ABOVE),
        ]
    )


def _filter_concentrations(records: DataFrame, *sides: int) -> DataFrame:
    is_valid = (
        is_plausible()
        & (F.col("result_value") > 0)
        & all_not_null(*MEASURE_KEY)
        & F.col("side").isin(*sides)
    )
    return filter_without_pushdown(
        records.withColumn("side", _censoring_side()), is_valid
    )


def _kaplan_meier(values: DataFrame, measures: GroupOps) -> DataFrame:
    value = F.col("value")
    detect_count = F.col("detects")
    row_count = F.col("rows")
    at_risk_df = measures.with_running(
        values,
        ["value"],
        at_most=(F.sum, row_count),
        detects_at_most=(F.sum, detect_count),
    )
    # The lowest detected value gets all remaining probability mass, so its survival factor is never needed.
    is_lowest = F.col("detects_at_most") == detect_count
    hazard = F.when(is_lowest, F.signum(detect_count)).otherwise(
        detect_count / F.col("at_most")
    )
    log_factor = F.when(is_lowest, 0.0).otherwise(F.log1p(-hazard))
    survival_df = measures.with_running(
        at_risk_df, [F.desc("value")], log_product=(F.sum, log_factor)
    )
    mass = F.exp(F.col("log_product") - log_factor) * hazard
    return survival_df.groupBy(*MEASURE_KEY).agg(
        F.sum(detect_count).alias("detect_rows"),
        F.sum(row_count - detect_count).alias("nondetect_rows"),
        (F.sum(value * detect_count) / F.sum(row_count)).alias("mean_lower"),
        (F.sum(value * row_count) / F.sum(row_count)).alias("mean_upper"),
        F.sum(F.when(detect_count > 0, value * mass)).alias("km_mean"),
    )


def compute_censored_statistics(records: DataFrame) -> DataFrame:
    """Compute three means per measure: non-detects as zero, as their limit, and by left-censored Kaplan-Meier."""
    counts_df = (
        _filter_concentrations(records, _EXACT, _BELOW)
        .groupBy(*MEASURE_KEY, "result_value")
        .agg(
            F.count_if(F.col("side") == _EXACT).alias("detects"),
            F.count("*").alias("rows"),
        )
    )
    rounded_value = round_significant(F.col("result_value")).alias("value")
    rounded_counts_df = counts_df.groupBy(*MEASURE_KEY, rounded_value).agg(
        *(F.sum(name).alias(name) for name in ("detects", "rows"))
    )
    return apply_by_group_size(rounded_counts_df, MEASURE_KEY, _kaplan_meier)


class _LognormalFitState(NamedTuple):
    """State for Newton's method in Olsen's parameterisation, where the log-likelihood is concave: z = slope * u - offset.

    u is a log result standardised by the `centre` and `scale` of the uncensored values. `offset` and `slope`
    are the current iterate, and the best_ fields hold the iterate with the highest log-likelihood so far.
    """

    done: bool = False
    exact_rows: float = 0
    censored_rows: float = 0
    centre: float = 0
    scale: float = 0
    offset: float = 0.0
    slope: float = 1.0
    best_offset: float = 0.0
    best_slope: float = 1.0
    best_likelihood: float = -math.inf
    steps: float = 0


def _normal_tail(t: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the standard normal log CDF, its first derivative and its negated second derivative."""
    log_pdf = -0.5 * t**2 - 0.5 * math.log(2 * math.pi)
    is_far_tail = t < -5
    # The CDF underflows in the far left tail, so compute the Mills ratio from its continued fraction.
    x = np.where(is_far_tail, -t, 5.0)
    fraction = np.zeros_like(t)
    if is_far_tail.any():
        for depth in range(40, 0, -1):
            fraction = depth / (x + fraction)
    cdf = 0.5 * np.fromiter(
        map(math.erfc, np.maximum(t, -5) / -math.sqrt(2)), float, len(t)
    )
    inverse_mills = np.where(is_far_tail, x + fraction, np.exp(log_pdf) / cdf)
    log_cdf = np.where(is_far_tail, log_pdf - np.log(x + fraction), np.log(cdf))
    return (
        log_cdf,
        inverse_mills,
        inverse_mills * np.where(is_far_tail, fraction, t + inverse_mills),
    )


def _censored_likelihood_terms(
    points: np.ndarray, state: _LognormalFitState
) -> np.ndarray:
    is_exact = points[:, 0] == _EXACT
    side, counts, log_limit = points[~is_exact, :3].T
    if not state.scale:
        return np.append(points[is_exact, 1:].sum(axis=0), counts.sum())
    u = (log_limit - state.centre) / state.scale
    log_cdf, score, curvature = _normal_tail(side * (state.slope * u - state.offset))
    return (
        np.stack(
            [
                log_cdf,
                side * score,
                side * score * u,
                curvature,
                curvature * u,
                curvature * u * u,
            ]
        )
        @ counts
    )


def _newton_step(state: _LognormalFitState, sums: np.ndarray) -> _LognormalFitState:
    if not state.scale:
        exact_rows, mean, stddev, max_min_ratio, censored_rows = sums
        if (
            exact_rows < MIN_EXACT_ROWS
            or max_min_ratio <= MIN_EXACT_RATIO
            or not censored_rows
        ):
            return state._replace(done=True)
        return state._replace(
            exact_rows=exact_rows,
            censored_rows=censored_rows,
            centre=mean,
            scale=stddev,
        )

    n = state.exact_rows
    params = np.array([state.offset, state.slope])
    best_params = np.array([state.best_offset, state.best_slope])
    censored_log_likelihood, score, score_u, curvature, curvature_u, curvature_uu = sums
    log_likelihood = (
        n * (math.log(state.slope) - params @ params / 2) + censored_log_likelihood
    )
    if log_likelihood < state.best_likelihood - 1e-12 * abs(log_likelihood):
        step = (params - best_params) / 2
    else:
        gradient = [
            -n * state.offset - score,
            n / state.slope - n * state.slope + score_u,
        ]
        information = [
            [n + curvature, -curvature_u],
            [-curvature_u, n / state.slope**2 + n + curvature_uu],
        ]
        best_params = params
        step = np.linalg.solve(information, gradient)
        state = state._replace(
            best_offset=state.offset,
            best_slope=state.slope,
            best_likelihood=log_likelihood,
        )
    while best_params[1] + step[1] <= 0:
        step /= 2
    offset, slope = best_params + step
    converged = abs(step[0]) < 1e-9 and abs(step[1]) < 1e-9 * slope
    if not converged and state.steps >= _MAX_STEPS:
        return state._replace(done=True, slope=0.0)
    return state._replace(
        done=converged, offset=offset, slope=slope, steps=state.steps + 1
    )


def fit_censored_lognormal(records: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood lognormal to each measure that has censored results and enough uncensored ones.

    Uncensored values are reduced to their count, mean and standard deviation, and censored values to a count
    per distinct limit, so the records are scanned once regardless of the number of iterations.
    A measure whose fit doesn't converge is returned with its counts and null estimates.
    """
    log_value = F.log("result_value")
    limit = F.when(F.col("side") != _EXACT, F.col("result_value"))
    stats_df = (
        _filter_concentrations(records, _EXACT, _BELOW, _ABOVE)
        .groupBy(*MEASURE_KEY, "side", limit)
        .agg(
            F.count("*").alias("rows"),
            F.avg(log_value).alias("level"),
            F.stddev_pop(log_value).alias("deviation"),
            (F.max("result_value") / F.min("result_value")).alias("ratio"),
        )
    )
    fit = IterativeFit(_LognormalFitState(), _censored_likelihood_terms, _newton_step)
    fitted_df = fit_groups(
        stats_df, MEASURE_KEY, ["side", "rows", "level", "deviation", "ratio"], fit
    )
    sigma = F.try_divide("scale", "slope")
    return filter_without_pushdown(fitted_df, F.col("scale") > 0).select(
        *MEASURE_KEY,
        F.col("exact_rows").cast("long"),
        F.col("censored_rows").cast("long"),
        F.exp(F.col("centre") + F.col("offset") * sigma).alias("geometric_mean"),
        sigma.alias("log_sigma"),
    )
