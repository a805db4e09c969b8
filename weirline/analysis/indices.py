"""Archive-wide yearly indices, adjusted for sampling points entering or leaving the network.

Log levels are fitted by least squares with point and year fixed effects. Centring each point's levels on their
mean eliminates the point effects from the normal equations exactly. That leaves one equation per year, whose terms are
sums over points, so a task solves for only a few dozen unknowns regardless of how many points a measure has.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.analysis.selection import MEASURE_KEY, is_plausible
from weirline.functions.building import all_not_null
from weirline.scaling.execution import filter_without_pushdown, materialise_with_metrics

_GROUP_KEY = ("material", *MEASURE_KEY)


def _compute_point_log_means(records: DataFrame) -> DataFrame:
    valid_df = filter_without_pushdown(
        records,
        is_plausible()
        & (F.col("result_value") > 0)
        & all_not_null("point_code", *MEASURE_KEY),
    )
    return valid_df.groupBy(*_GROUP_KEY, "point_code", "source_year").agg(
        F.avg(F.log("result_value")).alias("level")
    )


def _build_normal_equations(log_means_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Sum the `centred` levels and the weights of points `shared` with each of `years`, per measure and year.

    A point with data in k years has weight 1/k.
    """
    points_df = log_means_df.groupBy(*_GROUP_KEY, "point_code").agg(
        F.collect_list(F.struct("source_year", "level")).alias("levels"),
        F.avg("level").alias("usual"),
    )
    exploded_df = points_df.select(
        *_GROUP_KEY,
        "usual",
        F.col("levels.source_year").alias("years"),
        F.inline("levels"),
    )
    weights = (
        F.when(F.array_contains("years", year), 1 / F.size("years")).otherwise(0.0)
        for year in years
    )
    return exploded_df.groupBy(*_GROUP_KEY, "source_year").agg(
        F.count("*").alias("point_count"),
        F.avg("level").alias("level"),
        F.sum(F.col("level") - F.col("usual")).alias("centred"),
        F.array(*map(F.sum, weights)).cast("array<double>").alias("shared"),
    )


def _solve_year_effects(
    shared: np.ndarray, centred: np.ndarray, base: int
) -> list[float | None]:
    """Solve for year effects relative to the year at index `base`. Years not connected to it via shared points get None."""
    is_base = np.arange(len(centred)) == base
    connected = is_base
    while ((reachable := shared[connected].any(axis=0)) != connected).any():
        connected = reachable
    is_free = connected & ~is_base
    laplacian = np.diag(shared.sum(axis=1)) - shared
    effects = np.zeros(len(centred))
    effects[is_free] = np.linalg.solve(
        laplacian[np.ix_(is_free, is_free)], centred[is_free]
    )
    return [
        float(effect) if is_connected else None
        for effect, is_connected in zip(effects, connected)
    ]


def network_adjusted_levels(records: DataFrame) -> DataFrame:
    """Compute each year's level as a ratio to the `base_year` level, per material, test and unit.

    The base year has the most points, with ties going to the earliest. `raw_index` compares the geometric means of the
    points sampled each year. `adjusted_index` compares fitted year effects, and is null for years not connected to the
    base year via shared points. Flagged and non-positive results are excluded; censored results use their stored value.
    """
    log_means_df, metrics = materialise_with_metrics(
        _compute_point_log_means(records), years=F.collect_set("source_year")
    )
    years = sorted(metrics["years"])

    @F.pandas_udf("array<double>")
    def solve_effects_udf(
        group_years: pd.Series, shared: pd.Series, centred: pd.Series, base: pd.Series
    ) -> pd.Series:
        matrices = (
            weights.reshape(len(row_years), -1)[:, np.searchsorted(years, row_years)]
            for row_years, weights in zip(group_years, shared)
        )
        return pd.Series(list(map(_solve_year_effects, matrices, centred, base)))

    equation = F.struct("source_year", "point_count", "level", "centred", "shared")
    systems_df = (
        _build_normal_equations(log_means_df, years)
        .groupBy(*_GROUP_KEY)
        .agg(F.sort_array(F.collect_list(equation)).alias("rows"))
    )
    base_index = (
        F.array_position("rows.point_count", F.array_max("rows.point_count")).cast(
            "int"
        )
        - 1
    )
    effects = solve_effects_udf(
        "rows.source_year", F.flatten("rows.shared"), "rows.centred", base_index
    )
    fitted_df = systems_df.withColumns(
        {"effects": effects, "base": F.get("rows", base_index)}
    )
    return fitted_df.select(
        *_GROUP_KEY, "effects", "base", F.posexplode("rows").alias("place", "year")
    ).select(
        *_GROUP_KEY,
        "year.source_year",
        "year.point_count",
        F.col("base.source_year").alias("base_year"),
        F.exp(F.col("year.level") - F.col("base.level")).alias("raw_index"),
        F.exp(F.get("effects", "place")).alias("adjusted_index"),
    )
