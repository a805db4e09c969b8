"""Iterative per-group model fitting for groups of any size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.scaling.execution import materialise
from weirline.scaling.groups import (
    RangePartitionedGroupOps,
    get_max_group_rows,
    split_by_group_size,
)
from weirline.scaling.joins import LookupTable


class IterativeFit(NamedTuple):
    """An iterative fit: `measure(points, state)` sums over points and `advance(state, sums)` returns the next state.

    The state is a named tuple of numbers with a `done` field. The sums must be additive across disjoint sets of points.
    """

    start: tuple
    measure: Callable[[np.ndarray, tuple], np.ndarray]
    advance: Callable[[tuple, np.ndarray], tuple]


def _fit_small_groups(points: DataFrame, fit: IterativeFit, num_cols: int) -> DataFrame:
    def fit_group(values: np.ndarray) -> list[float]:
        state = fit.start
        matrix = values.reshape(-1, num_cols)
        while not state.done:
            state = fit.advance(state, fit.measure(matrix, state))
        return list(map(float, state))

    @F.pandas_udf("array<double>")
    def fit_udf(groups: pd.Series) -> pd.Series:
        return groups.map(fit_group)

    grouped_df = points.groupBy("group").agg(
        F.flatten(F.collect_list("point")).alias("flat")
    )
    return grouped_df.select("group", fit_udf("flat").alias("state"))


def _fit_large_groups(points: DataFrame, fit: IterativeFit, num_cols: int) -> DataFrame:
    state_type = type(fit.start)

    @F.pandas_udf("array<double>")
    def measure_udf(chunks: pd.Series, states: pd.Series) -> pd.Series:
        pairs = zip(chunks, states)
        return pd.Series(
            [
                fit.measure(values.reshape(-1, num_cols), state_type(*state))
                for values, state in pairs
            ]
        )

    @F.pandas_udf("array<double>")
    def advance_udf(states: pd.Series, totals: pd.Series) -> pd.Series:
        pairs = zip(states, totals)
        return pd.Series(
            [
                list(map(float, fit.advance(state_type(*state), sums)))
                for state, sums in pairs
            ]
        )

    sized_df = RangePartitionedGroupOps(["group"]).with_totals(
        points, size=F.count("*")
    )
    chunk_id = F.pmod(
        F.xxhash64("point"), F.ceil(F.col("size") * 2 / get_max_group_rows(points))
    )
    chunks = materialise(
        sized_df.groupBy("group", chunk_id).agg(
            F.flatten(F.collect_list("point")).alias("flat")
        )
    )
    states = (
        chunks.select("group")
        .distinct()
        .withColumn("state", F.lit(list(map(float, fit.start))))
    )
    final_states = states.limit(0)
    is_done = F.col("state")[fit.start._fields.index("done")] != 0
    while (active_states := LookupTable(states.where(~is_done))).size:
        terms = active_states.join_to(chunks, ["group"], "inner").select(
            "*", F.posexplode(measure_udf("flat", "state"))
        )
        sums = terms.groupBy("group", "state", "pos").agg(F.sum("col").alias("sum"))
        totals = sums.groupBy("group", "state").agg(
            F.sort_array(F.collect_list(F.struct("pos", "sum"))).alias("sums")
        )
        states = materialise(
            totals.select(
                "group", advance_udf("state", F.col("sums.sum")).alias("state")
            )
        )
        final_states = final_states.union(states.where(is_done))
    return final_states


def fit_groups(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[Column | str],
    fit: IterativeFit,
) -> DataFrame:
    """Fit a model per group on `input_cols`, which must be non-null. Return the keys and the final state's fields.

    Small groups iterate within a single task. Larger groups are split into chunks and run a job per iteration.
    """
    points = df.select(
        F.struct(*keys).alias("group"),
        F.array(*input_cols).cast("array<double>").alias("point"),
    )
    small_groups, large_groups = split_by_group_size(points, ["group"])
    states = _fit_small_groups(small_groups, fit, len(input_cols))
    if large_groups is not None:
        states = states.union(_fit_large_groups(large_groups, fit, len(input_cols)))
    state_cols = (
        F.col("state")[index].alias(name)
        for index, name in enumerate(fit.start._fields)
    )
    return states.select("group.*", *state_cols)
