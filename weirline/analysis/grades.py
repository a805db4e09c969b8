"""Chemical quality grades (A to F) for river points, based on ammonia, oxygen demand and dissolved oxygen."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.analysis.selection import RIVER
from weirline.functions.building import all_not_null, first_match
from weirline.scaling.execution import filter_without_pushdown
from weirline.scaling.groups import apply_by_group_size, count_values

_GRADES, _WORST_GRADE = "ABCDE", "F"
_TOLERANCE = 1e-9


class _Standard(NamedTuple):
    measure: str
    test_name: str
    unit: str
    percentile: int
    limits: tuple[float, ...]

    @property
    def column(self) -> str:
        return f"{self.measure}_p{self.percentile}"

    def is_met(self, grade_index: int) -> Column:
        """Check the grade's limit, which is a maximum for percentiles above 50 and a minimum otherwise."""
        value = F.col(self.column)
        limit = self.limits[grade_index]
        return (
            value <= limit + _TOLERANCE
            if self.percentile > 50
            else value >= limit - _TOLERANCE
        )


# Limits are listed in grade order, from A to E.
_STANDARDS = (
    _Standard(
        "ammonia", "Ammoniacal Nitrogen as N", "mg/l", 90, (0.25, 0.6, 1.3, 2.5, 9)
    ),
    _Standard("bod", "BOD : 5 Day ATU", "mg/l", 90, (2.5, 4, 6, 8, 15)),
    _Standard(
        "oxygen", "Oxygen, Dissolved, % Saturation", "%", 10, (80, 70, 60, 50, 20)
    ),
)


def _compute_rolling_percentiles(records: DataFrame, window_years: int) -> DataFrame:
    """Compute percentiles over the `window_years` ending in `source_year`. `least_age` is 0 if that year has data."""
    test_name = F.col("test_name")
    unit = F.lower("unit")
    measure = first_match(
        ((test_name == standard.test_name) & (unit == standard.unit), standard.measure)
        for standard in _STANDARDS
    )
    is_graded = (F.col("material") == RIVER) & all_not_null("point_code", "measure")
    group_key = ["point_code", "source_year", "measure"]
    value_counts_df = count_values(
        filter_without_pushdown(records.withColumn("measure", measure), is_graded),
        group_key,
        F.col("result_value"),
    )
    exploded_df = value_counts_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_years - 1)))
    )
    periods_df = exploded_df.withColumn(
        "source_year", F.col("source_year") + F.col("age")
    )
    probabilities = {
        f"p{standard.percentile}": standard.percentile / 100 for standard in _STANDARDS
    }
    extra_aggs = F.sum("weight").alias("rows"), F.min("age").alias("least_age")
    return apply_by_group_size(
        periods_df,
        group_key,
        lambda df, group_ops: group_ops.quantiles(df, probabilities, *extra_aggs),
    )


def compute_river_quality_grades(
    records: DataFrame, window_years: int = 3, min_records: int = 4
) -> DataFrame:
    """Return `grade` and `previous_grade` for each river point and year with data, using the trailing `window_years`.

    Assigns the best grade whose three limits are all met, or null if any measure has fewer than `min_records` results.
    """
    count_aggs, percentile_aggs = [], []
    for standard in _STANDARDS:
        is_measure = F.col("measure") == standard.measure
        row_count = F.col("rows")
        count_aggs.append(
            F.sum(F.when(is_measure, row_count).otherwise(0)).alias(
                f"{standard.measure}_rows"
            )
        )
        percentile_value = F.when(
            is_measure & (row_count >= min_records), F.col(f"p{standard.percentile}")
        )
        percentile_aggs.append(F.max(percentile_value).alias(standard.column))
    by_point_year = _compute_rolling_percentiles(records, window_years).groupBy(
        "point_code", "source_year"
    )
    sampled_years_df = (
        by_point_year.agg(
            *count_aggs, *percentile_aggs, F.min("least_age").alias("age")
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )

    grade_conditions = (
        reduce(operator.and_, (spec.is_met(grade_index) for spec in _STANDARDS))
        for grade_index in range(len(_GRADES))
    )
    grade = F.when(
        all_not_null(*(spec.column for spec in _STANDARDS)),
        first_match(zip(grade_conditions, _GRADES), _WORST_GRADE),
    )
    prior_years_window = (
        Window.partitionBy("point_code")
        .orderBy("source_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sampled_years_df.withColumn("grade", grade).withColumn(
        "previous_grade", F.last("grade", True).over(prior_years_window)
    )
