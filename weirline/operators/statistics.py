"""Descriptive statistics for clean records. Censored and flagged results are included at their stored value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.building import all_not_null, first_match, percent
from weirline.scaling.groups import (
    GroupOps,
    apply_by_group_size,
    count_values,
    top_n_per_key,
)

QUANTILES = {"median_value": 0.5, "p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9}
ALL_STATISTICS = (
    "row_count",
    "min_value",
    "max_value",
    "mean_value",
    "median_value",
    "std_value",
    "p10",
    "p25",
    "p75",
    "p90",
)

# Number of top values listed per field in the quality report.
TOP_N_LIMITS = {"material": 15, "test_name": 20, "unit": 25}


def describe_results(
    records: DataFrame, keys: Sequence[str], metrics: Sequence[str] = ALL_STATISTICS
) -> DataFrame:
    """Compute exact statistics of `result_value` per group, with linearly interpolated quantiles.

    Laboratories report few significant digits, so everything is computed from a frequency table of distinct values,
    which stays small regardless of a test's row count.
    """
    value, weight = F.col("value"), F.col("weight")
    row_count = F.sum(weight)
    min_value = F.min(value)
    max_value = F.max(value)
    sum_squared_deviations = F.when(min_value == max_value, 0.0).otherwise(
        F.sum(weight * (value - F.col("mean")) ** 2)
    )
    quantile_levels = {
        name: level for name, level in QUANTILES.items() if name in metrics
    }

    def summarise(value_counts: DataFrame, group_ops: GroupOps) -> DataFrame:
        counts_with_totals = group_ops.with_totals(
            value_counts, weighted=F.sum(value * weight), size=row_count
        )
        return group_ops.quantiles(
            counts_with_totals.withColumn("mean", F.col("weighted") / F.col("size")),
            quantile_levels,
            row_count.alias("row_count"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            F.max("mean").alias("mean_value"),
            F.sqrt(F.try_divide(sum_squared_deviations, row_count - 1)).alias(
                "std_value"
            ),
        )

    return apply_by_group_size(
        count_values(records, keys, F.col("result_value")), keys, summarise
    ).select(*keys, *metrics)


def statistics_by_test(records: DataFrame) -> DataFrame:
    """Summarise the distribution of results by test and unit."""
    return describe_results(records, ["test_name", "unit"])


def statistics_by_type(records: DataFrame) -> DataFrame:
    """Summarise results by water type and test. Results in different units are aggregated together."""
    return describe_results(
        records,
        ["material", "test_name"],
        ["row_count", "mean_value", "median_value", "std_value"],
    )


def statistics_by_season(records: DataFrame) -> DataFrame:
    """Summarise results by season and test across all years. Results in different units are aggregated together."""
    return describe_results(
        records, ["season", "test_name"], ["row_count", "mean_value", "median_value"]
    )


def rows_per_year(records: DataFrame) -> DataFrame:
    """Count records per calendar year."""
    return records.groupBy("source_year").agg(F.count("*").alias("row_count"))


def rows_per_category(records: DataFrame) -> DataFrame:
    """Return the count and percentage of records in each of the workbook's few categories."""
    counts = records.groupBy("category").agg(F.count("*").alias("row_count"))
    total_rows = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("percent_of_rows", percent(F.col("row_count"), total_rows))


def flags_by_test(records: DataFrame) -> DataFrame:
    """Count implausible results by test and unit, omitting groups that have none."""
    counts = records.groupBy("test_name", "unit").agg(
        F.count_if("plausibility_flag").alias("flagged_rows")
    )
    return counts.filter(F.col("flagged_rows") > 0)


def summarise_coverage(records: DataFrame) -> DataFrame:
    """Return a single-row summary of the dataset's row counts, distinct counts and time range."""
    return records.agg(
        F.count("sampled_at").alias("final_rows"),
        F.count_distinct("point_code").alias("point_count"),
        F.count_distinct("test_name").alias("test_count"),
        F.count_distinct("material").alias("material_count"),
        F.count_distinct("unit").alias("unit_count"),
        F.min("sampled_at").alias("first_at"),
        F.max("sampled_at").alias("last_at"),
        F.count_if(all_not_null("latitude", "longitude")).alias("located_rows"),
        F.count("qualifier").alias("qualified_rows"),
        F.count_if("plausibility_flag").alias("flagged_rows"),
    )


def with_run_metadata(
    coverage: DataFrame, duplicates_removed: Column | int, mode: str
) -> DataFrame:
    """Add `duplicates_removed` and `run_mode` to the output of `summarise_coverage`."""
    metadata = {
        "duplicates_removed": F.lit(duplicates_removed).cast("long"),
        "run_mode": F.lit(mode.upper()),
    }
    return coverage.withColumns(metadata)


def top_values(
    records: DataFrame, limits: Mapping[str, int] = TOP_N_LIMITS
) -> DataFrame:
    """Return the most frequent values of each field, with their percentage of all records. Null counts as a value."""
    # An extra constant field yields the total row count from the same aggregation.
    unpivoted = records.withColumn("_all", F.lit("")).unpivot(
        [], [*limits, "_all"], "field_name", "field_value"
    )
    counts = unpivoted.groupBy("field_name", "field_value").agg(
        F.count("*").alias("row_count")
    )
    order = [F.desc("row_count"), F.asc_nulls_last("field_value")]
    top_counts = top_n_per_key(
        counts, ["field_name"], order, max(limits.values()), "place"
    )
    # Only the top N rows per field remain, so an unpartitioned window is safe.
    percentage = percent(
        F.col("row_count"), F.max("row_count").over(Window.partitionBy())
    )
    limit = first_match(
        (F.col("field_name") == name, count) for name, count in limits.items()
    )
    ranked = top_counts.select(
        "field_name",
        "place",
        "field_value",
        "row_count",
        percentage.alias("percent_of_rows"),
    )
    return ranked.filter(F.col("place") <= limit)
