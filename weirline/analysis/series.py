"""Time series analyses per test and sampling point.

Each series is first aggregated to one row per day, month or year. This bounds the size of window
partitions, even for an automatic station that reports every minute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.analysis.selection import (
    MEASURE_KEY,
    SERIES_KEY,
    is_positive_uncensored,
    is_plausible,
    sample_day,
)
from weirline.functions.building import all_not_null
from weirline.operators.records import RECORD_KEY
from weirline.scaling.execution import filter_without_pushdown
from weirline.scaling.groups import GroupOps, apply_by_group_size

# Relative differences below this tolerance are treated as floating-point noise.
_CHANGE_TOLERANCE = 1e-9

# Tolerance for the rounding error in a mean whose terms cancel out.
_ROUNDING_TOLERANCE = 1e-12

# Scales a median absolute deviation to the standard deviation of normally distributed data.
_MAD_TO_STDDEV = 1.4826


def _filter_plausible_series(records_df: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        records_df, is_plausible() & all_not_null(*SERIES_KEY)
    )


def _slope(earlier: Column, later: Column) -> Column:
    change = later["level"] - earlier["level"]
    is_negligible = F.abs(change) <= _CHANGE_TOLERANCE * F.greatest(
        F.abs(earlier["level"]), F.abs(later["level"])
    )
    return F.when(is_negligible, 0.0).otherwise(
        change / (later["source_year"] - earlier["source_year"])
    )


def compute_site_trends(records_df: DataFrame, min_years: int = 5) -> DataFrame:
    """Compute the Mann-Kendall statistic and Sen's slope of each series' yearly medians. Missing years aren't imputed."""
    year_key = [*SERIES_KEY, "source_year"]
    values_df = _filter_plausible_series(records_df).selectExpr(
        *year_key, "result_value AS value", "1L AS weight"
    )
    yearly_df = apply_by_group_size(
        values_df,
        year_key,
        lambda df, group_ops: group_ops.quantiles(df, {"level": 0.5}),
    )

    levels, slopes = F.col("levels"), F.col("slopes")
    series_df = yearly_df.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("source_year", "level"))).alias("levels")
    )
    pairwise_slopes = F.transform(
        levels,
        lambda later, index: F.transform(
            F.slice(levels, 1, index), lambda earlier: _slope(earlier, later)
        ),
    )
    lower_median, upper_median = (
        F.get(slopes, ((F.size(slopes) - offset) / 2).cast("int")) for offset in (1, 0)
    )
    eligible_df = series_df.filter(F.size(levels) >= min_years)
    return eligible_df.withColumn(
        "slopes", F.sort_array(F.flatten(pairwise_slopes))
    ).select(
        *SERIES_KEY,
        F.size(levels).cast("long").alias("year_count"),
        F.array_min("levels.source_year").alias("first_year"),
        F.array_max("levels.source_year").alias("last_year"),
        F.aggregate(slopes, F.lit(0.0), lambda acc, slope: acc + F.signum(slope))
        .cast("long")
        .alias("kendall_s"),
        ((lower_median + upper_median) / 2).alias("sen_slope"),
    )


def compute_rolling_means(records_df: DataFrame, window_days: int = 365) -> DataFrame:
    """Compute each series' rolling count, mean and maximum over the `window_days` days ending on each sampled day."""
    daily_df = (
        _filter_plausible_series(records_df)
        .groupBy(*SERIES_KEY, sample_day().alias("sample_day"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("result_value").alias("sum"),
            F.max("result_value").alias("max"),
        )
    )
    trailing_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    return daily_df.withColumn("day_number", F.unix_date("sample_day")).select(
        *SERIES_KEY,
        "sample_day",
        F.sum("rows").over(trailing_window).alias("row_count"),
        (
            F.sum("sum").over(trailing_window) / F.sum("rows").over(trailing_window)
        ).alias("mean_value"),
        F.max("max").over(trailing_window).alias("max_value"),
    )


def resample_monthly(records_df: DataFrame, max_gap_months: int = 2) -> DataFrame:
    """Compute monthly means per series and water type, linearly interpolating gaps of up to `max_gap_months`.

    Interpolated months have `is_filled` set and a `row_count` of 0. Longer gaps aren't filled, and nothing is extrapolated.
    """
    group_key = ["point_code", "material", *MEASURE_KEY]
    level = F.col("level")
    step = F.col("step")
    monthly_df = (
        _filter_plausible_series(records_df)
        .groupBy(*group_key, F.trunc(sample_day(), "month").alias("month"))
        .agg(F.count("*").alias("rows"), F.avg("result_value").alias("level"))
    )
    window = Window.partitionBy(*group_key).orderBy("month")
    month_index = 12 * F.year("month") + F.month("month")
    spans_df = monthly_df.withColumns(
        {
            "span": F.lead(month_index).over(window) - month_index,
            "next": F.lead(level).over(window),
        }
    )
    months_to_fill = F.when(
        F.col("span") <= max_gap_months + 1, F.col("span") - 1
    ).otherwise(0)
    value = F.when(step == 0, level).otherwise(
        level + (F.col("next") - level) * step / F.col("span")
    )
    return spans_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), months_to_fill))
    ).select(
        *group_key,
        F.add_months("month", step).alias("month_start"),
        F.when(step == 0, F.col("rows")).otherwise(0).alias("row_count"),
        F.when(F.abs(value) <= _ROUNDING_TOLERANCE, 0.0)
        .otherwise(value)
        .alias("monthly_value"),
        (step > 0).alias("is_filled"),
    )


def find_monitoring_periods(
    records_df: DataFrame, max_gap_days: int = 365
) -> DataFrame:
    """Sessionise each point and test at gaps over `max_gap_days`, returning each period and the gap before it."""
    group_key = ["point_code", "test_name"]
    daily_df = (
        records_df.filter(all_not_null(*group_key))
        .groupBy(*group_key, sample_day().alias("day"))
        .count()
    )
    window = Window.partitionBy(*group_key).orderBy("day")
    gap = F.datediff("day", F.lag("day").over(window))
    gaps_df = daily_df.withColumn("gap", F.when(gap > max_gap_days, gap))
    periods_df = (
        gaps_df.withColumn("period", F.count("gap").over(window))
        .groupBy(*group_key, "period")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("day_count"),
            F.sum("count").alias("row_count"),
            F.max("gap").alias("gap_days"),
        )
    )
    return periods_df.drop("period")


def detect_site_anomalies(
    records_df: DataFrame, threshold: float = 5.0, min_records: int = 10
) -> DataFrame:
    """Return results whose absolute robust z-score (median/MAD of their series' log values) exceeds `threshold`."""
    columns = [*RECORD_KEY, *SERIES_KEY, "sampled_at", "result_value"]
    log_value = F.log("result_value")
    residual = log_value - F.col("median")
    robust_stddev = _MAD_TO_STDDEV * F.col("mad")

    def find_outliers(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        df = group_ops.with_median(
            group_ops.with_totals(df, size=F.count("*")), log_value, "median"
        )
        df = group_ops.with_median(
            df.filter(F.col("size") >= min_records), F.abs(residual), "mad"
        )
        score = F.when(
            robust_stddev >= _CHANGE_TOLERANCE, F.try_divide(residual, robust_stddev)
        )
        scored_df = df.select(
            *columns, F.exp("median").alias("usual_value"), score.alias("robust_score")
        )
        return scored_df.filter(F.abs("robust_score") > threshold)

    return apply_by_group_size(
        filter_without_pushdown(
            records_df, is_positive_uncensored() & all_not_null(*SERIES_KEY)
        ).select(*columns),
        SERIES_KEY,
        find_outliers,
    )
