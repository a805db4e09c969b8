"""Sample-level analyses: the parameter matrix and correlations between measures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.analysis.selection import (
    MEASURE_KEY,
    PARAMETERS,
    is_positive_uncensored,
    is_parameter,
    is_plausible,
)
from weirline.functions.building import all_not_null
from weirline.scaling.execution import filter_without_pushdown, materialise
from weirline.scaling.joins import LookupTable

SAMPLE_KEY = ("point_code", "sample_id", "sampled_at")
MATRIX_KEY = (*SAMPLE_KEY, "material")

# Levels with a range below this tolerance are treated as constant, so their correlation is null.
_CONSTANT_TOLERANCE = 1e-9

_MOMENT_COLUMNS = (
    "n",
    "mean_a",
    "mean_b",
    "square_a",
    "square_b",
    "product",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
)
_MOMENT_SCHEMA = "a bigint, b bigint, " + ", ".join(
    f"{name} double" for name in _MOMENT_COLUMNS
)
_LEVELS_PER_BLOCK = 500_000


def sample_matrix(records_df: DataFrame) -> DataFrame:
    """Pivot to one row per sample, with the mean of its plausible results for each main sensing parameter."""
    means = (
        F.avg(F.when(is_plausible() & is_parameter(name), F.col("result_value"))).alias(
            name
        )
        for name in PARAMETERS
    )
    identified_df = records_df.filter(all_not_null("point_code", "sample_id"))
    return identified_df.groupBy(*MATRIX_KEY).agg(
        F.count("*").alias("row_count"), *means
    )


def _compute_co_moments(samples: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Yield the co-moments of measure pairs, one batch per row of the upper triangle of a sparse Gram matrix."""
    entries = samples.flatten()
    measure_ids = entries.field("measure").to_numpy()
    levels = entries.field("level").to_numpy()
    lengths = samples.value_lengths().to_numpy()
    pair_counts = (
        np.repeat(np.cumsum(lengths), lengths) - np.arange(len(measure_ids)) - 1
    )
    entry_indices = np.flatnonzero(pair_counts)
    if not len(entry_indices):
        return
    entry_indices = entry_indices[np.argsort(measure_ids[entry_indices], kind="stable")]
    for group in np.split(
        entry_indices, np.flatnonzero(np.diff(measure_ids[entry_indices])) + 1
    ):
        left = np.repeat(group, pair_counts[group])
        right = (
            left
            + np.arange(len(left))
            - np.repeat(
                np.cumsum(pair_counts[group]) - pair_counts[group], pair_counts[group]
            )
            + 1
        )
        order = np.argsort(measure_ids[right], kind="stable")
        right_ids, starts, n = np.unique(
            measure_ids[right][order], return_index=True, return_counts=True
        )
        paired_levels = np.stack([levels[left][order], levels[right][order]])
        means = np.add.reduceat(paired_levels, starts, axis=1) / n
        centred = paired_levels - np.repeat(means, n, axis=1)
        sums = np.add.reduceat(
            np.vstack([centred**2, centred[0] * centred[1]]), starts, axis=1
        )
        minima = np.minimum.reduceat(paired_levels, starts, axis=1)
        maxima = np.maximum.reduceat(paired_levels, starts, axis=1)
        columns = [
            np.full_like(right_ids, measure_ids[group[0]]),
            right_ids,
            n.astype(float),
            *means,
            *sums,
            *minima,
            *maxima,
        ]
        yield pa.record_batch(columns, names=["a", "b", *_MOMENT_COLUMNS])


def _compute_block_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block, level_count = [], 0
    for batch in batches:
        block.append(batch.column("levels"))
        level_count += len(block[-1].flatten())
        if level_count >= _LEVELS_PER_BLOCK:
            yield from _compute_co_moments(pa.concat_arrays(block))
            block, level_count = [], 0
    if block:
        yield from _compute_co_moments(pa.concat_arrays(block))


def _merge_moments(moments_df: DataFrame) -> DataFrame:
    """Merge per-block centred moments into a correlation for each pair (Chan, Golub and LeVeque, 1979)."""
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    pooled_means = {
        side: F.sum(n * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ab"
    }
    shifted_df = moments_df.withColumns(
        {f"shift_{side}": F.col(f"mean_{side}") - pooled_means[side] for side in "ab"}
    )
    sum_squares_a, sum_squares_b = (
        F.sum(F.col(f"square_{side}") + n * F.col(f"shift_{side}") ** 2)
        for side in "ab"
    )
    sum_products = F.sum(F.col("product") + n * F.col("shift_a") * F.col("shift_b"))
    min_range = F.least(
        *(F.max(f"high_{side}") - F.min(f"low_{side}") for side in "ab")
    )
    correlation = F.when(
        min_range >= _CONSTANT_TOLERANCE,
        F.try_divide(sum_products, F.sqrt(sum_squares_a * sum_squares_b)),
    )
    return shifted_df.groupBy("a", "b").agg(
        F.sum(n).cast("long").alias("sample_count"), correlation.alias("correlation")
    )


def compute_correlations(records_df: DataFrame, min_samples: int = 30) -> DataFrame:
    """Compute the Pearson correlation of log levels for each pair of measures sharing at least `min_samples` samples.

    To avoid a self-join, measures with too few samples are filtered out and each task pre-aggregates
    its samples into moments per pair of measures. Only those moments are shuffled, not individual pairs.
    """
    valid_df = filter_without_pushdown(
        records_df,
        is_plausible()
        & is_positive_uncensored()
        & all_not_null("point_code", "sample_id", *MEASURE_KEY),
    )
    levels_df = materialise(
        valid_df.groupBy(*SAMPLE_KEY, *MEASURE_KEY).agg(
            F.avg(F.log("result_value")).alias("level")
        )
    )
    frequent_df = (
        levels_df.groupBy(*MEASURE_KEY).count().filter(F.col("count") >= min_samples)
    )
    measure_lookup = LookupTable(
        frequent_df.select(
            *MEASURE_KEY, F.monotonically_increasing_id().alias("measure")
        )
    )

    by_sample = measure_lookup.join_to(levels_df, MEASURE_KEY, "inner").groupBy(
        *SAMPLE_KEY
    )
    samples_df = by_sample.agg(
        F.sort_array(F.collect_list(F.struct("measure", "level"))).alias("levels")
    )
    pairs_df = _merge_moments(
        samples_df.select("levels").mapInArrow(_compute_block_moments, _MOMENT_SCHEMA)
    )
    pairs_df = pairs_df.filter(F.col("sample_count") >= min_samples)
    for side in "ab":
        joined_df = measure_lookup.join_to(
            pairs_df, [side], "inner", [*MEASURE_KEY, side]
        )
        pairs_df = joined_df.withColumn(side, F.struct(*MEASURE_KEY)).drop(*MEASURE_KEY)
    measure_a = F.least("a", "b")
    measure_b = F.greatest("a", "b")
    return pairs_df.select(
        measure_a["test_name"].alias("test_a"),
        measure_a["unit"].alias("unit_a"),
        measure_b["test_name"].alias("test_b"),
        measure_b["unit"].alias("unit_b"),
        "sample_count",
        "correlation",
    )
