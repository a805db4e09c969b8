"""Baseline ranges estimated by sigma clipping."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.analysis.selection import (
    MEASURE_KEY,
    is_positive_uncensored,
    is_plausible,
)
from weirline.functions.building import all_not_null
from weirline.scaling.execution import filter_without_pushdown
from weirline.scaling.fitting import IterativeFit, fit_groups
from weirline.scaling.groups import count_values

MIN_ROWS = 20
MAX_CLIP_ITERATIONS = 10
CLIP_SIGMAS = 3


class _SigmaClipState(NamedTuple):
    """Iteration state for sigma clipping. Retained values always form an interval, so only its bounds are stored."""

    done: bool = False
    low: float = -math.inf
    high: float = math.inf
    mean: float = 0
    deviation: float = 0
    all_rows: float = 0
    kept_rows: float = 0
    trims: float = 0


def _compute_interval_moments(points: np.ndarray, state: _SigmaClipState) -> np.ndarray:
    log_values, weights = points[
        (points[:, 0] >= state.low) & (points[:, 0] <= state.high)
    ].T
    residuals = log_values - state.mean
    return np.array([weights.sum(), weights @ residuals, weights @ residuals**2])


def _sigma_clip_step(state: _SigmaClipState, sums: np.ndarray) -> _SigmaClipState:
    row_count, residual_sum, sum_of_squares = sums
    if not state.all_rows and row_count < MIN_ROWS:
        return state._replace(done=True)
    mean_shift = residual_sum / row_count
    stddev = math.sqrt(
        max(sum_of_squares - residual_sum * mean_shift, 0) / (row_count - 1)
    )
    state = state._replace(mean=state.mean + mean_shift)
    if abs(mean_shift) > 100 * stddev + 1e-12:
        # Moments taken this far from the mean lose precision in the standard deviation, so recompute the same interval.
        return state
    clip_rounds = state.trims + (row_count < state.kept_rows)
    half_width = CLIP_SIGMAS * stddev + 1e-9
    return state._replace(
        done=row_count == state.kept_rows or clip_rounds == MAX_CLIP_ITERATIONS,
        low=max(state.low, state.mean - half_width),
        high=min(state.high, state.mean + half_width),
        deviation=stddev,
        all_rows=state.all_rows or row_count,
        kept_rows=row_count,
        trims=clip_rounds,
    )


def compute_clipped_baselines(records: DataFrame) -> DataFrame:
    """Compute the typical value and range per material and measure by iteratively sigma clipping log results."""
    keys = ["material", *MEASURE_KEY]
    value_counts_df = count_values(
        filter_without_pushdown(
            records,
            is_plausible() & is_positive_uncensored() & all_not_null(*MEASURE_KEY),
        ),
        keys,
        F.col("result_value"),
    )
    fitted_df = fit_groups(
        value_counts_df,
        keys,
        [F.log("value"), "weight"],
        IterativeFit(_SigmaClipState(), _compute_interval_moments, _sigma_clip_step),
    )
    mean = F.col("mean")
    half_width = CLIP_SIGMAS * F.col("deviation")
    return filter_without_pushdown(fitted_df, F.col("all_rows") > 0).select(
        *keys,
        F.col("all_rows").cast("long").alias("row_count"),
        F.col("kept_rows").cast("long"),
        F.col("trims").cast("int").alias("rounds"),
        F.exp(mean).alias("typical_value"),
        F.exp(mean - half_width).alias("low_limit"),
        F.exp(mean + half_width).alias("high_limit"),
    )
