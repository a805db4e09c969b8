"""Checks that results are comparable across years, sources, units, locations and replicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.analysis.selection import (
    MEASURE_KEY,
    SERIES_KEY,
    is_positive_uncensored,
    is_plausible,
    sample_day,
)
from weirline.functions.building import all_not_null, percent
from weirline.functions.geo import great_circle_distance, to_cartesian
from weirline.functions.parsing import UPPER_BOUND_QUALIFIERS
from weirline.functions.units import round_significant
from weirline.scaling.execution import filter_without_pushdown, materialise
from weirline.scaling.groups import apply_by_group_size, count_values


def compute_detection_limit_history(records: DataFrame) -> DataFrame:
    """Return the modal detection limit per measure and year, and its ratio to the previous year with non-detects.

    When a laboratory lowers its limit, stored results fall even if water quality is unchanged.
    Ties for the mode go to the highest limit. Years without non-detects are omitted.
    """
    year_key = [*MEASURE_KEY, "source_year"]
    limit = F.when(
        F.col("qualifier").isin(*UPPER_BOUND_QUALIFIERS) & (F.col("result_value") > 0),
        F.col("result_value"),
    )
    counts_df = (
        filter_without_pushdown(records, is_plausible() & all_not_null(*MEASURE_KEY))
        .groupBy(*year_key, limit.alias("limit"))
        .count()
    )
    rounded_counts_df = counts_df.groupBy(
        *year_key, round_significant(F.col("limit")).alias("limit")
    ).agg(F.sum("count").alias("rows"))
    nondetects = F.when(F.isnotnull("limit"), F.struct("rows", "limit"))
    yearly_df = rounded_counts_df.groupBy(*year_key).agg(
        F.sum("rows").alias("row_count"),
        F.sum(nondetects["rows"]).alias("nondetect_rows"),
        F.max(nondetects)["limit"].alias("usual_limit"),
    )
    previous_limit = F.lag("usual_limit").over(
        Window.partitionBy(*MEASURE_KEY).orderBy("source_year")
    )
    return yearly_df.filter(F.isnotnull("usual_limit")).withColumn(
        "limit_ratio", F.col("usual_limit") / previous_limit
    )


def find_mixed_unit_tests(records: DataFrame) -> DataFrame:
    """Find tests that still have multiple units after conversion, so their statistics by water type and season mix units.

    Units are compared case-insensitively, and null counts as a distinct unit.
    """
    unit_counts_df = records.groupBy("test_name", F.lower("unit").alias("unit")).count()
    modal_unit = F.min(F.struct(-F.col("count"), F.isnull("unit"), "unit"))["unit"]
    test_stats_df = unit_counts_df.groupBy("test_name").agg(
        F.count("*").alias("unit_count"),
        F.sum("count").alias("row_count"),
        modal_unit.alias("main_unit"),
        percent(F.max("count"), F.sum("count")).alias("main_unit_percent"),
    )
    return test_stats_df.filter(F.col("unit_count") > 1)


def compute_replicate_agreement(
    records: DataFrame, discordant_ratio: float = 2.0
) -> DataFrame:
    """Compute replicate agreement per measure. Replicates share a point, time and material but have different IDs.

    `log_deviation` is their pooled standard deviation on a log scale, roughly the relative error of one result.
    """
    valid_df = filter_without_pushdown(
        records, is_plausible() & is_positive_uncensored() & all_not_null(*SERIES_KEY)
    )
    replicate_stats_df = valid_df.groupBy(*SERIES_KEY, "sampled_at", "material").agg(
        F.count("*").alias("rows"),
        F.var_pop(F.log("result_value")).alias("variance"),
        (F.max("result_value") / F.min("result_value")).alias("ratio"),
    )
    row_count = F.col("rows")
    return (
        replicate_stats_df.filter(row_count > 1)
        .groupBy(*MEASURE_KEY)
        .agg(
            F.count("*").alias("replicate_sets"),
            F.sum(row_count).alias("row_count"),
            F.count_if(F.col("ratio") > discordant_ratio).alias("discordant_sets"),
            F.sqrt(F.sum(row_count * F.col("variance")) / F.sum(row_count - 1)).alias(
                "log_deviation"
            ),
        )
    )


def detect_station_moves(records: DataFrame, tolerance_m: float = 100.0) -> DataFrame:
    """Return a row each time a point moves more than `tolerance_m` between consecutive sampling days.

    A series that spans a move mixes two locations. Each day's position comes from its latest record with coordinates.
    """
    located_df = filter_without_pushdown(
        records, all_not_null("point_code", "latitude", "longitude")
    )
    latest = F.max(F.struct("sampled_at", "record_id", "latitude", "longitude"))
    daily_df = located_df.groupBy("point_code", sample_day().alias("moved_by")).agg(
        latest["latitude"].alias("latitude"), latest["longitude"].alias("longitude")
    )
    point_window = Window.partitionBy("point_code").orderBy("moved_by")
    position = to_cartesian(F.col("latitude"), F.col("longitude"))
    lag_columns = {
        "last_seen_before": F.lag("moved_by").over(point_window),
        "old_place": F.lag(position).over(point_window),
    }
    lagged_df = daily_df.withColumns(lag_columns).filter(
        F.isnotnull("last_seen_before")
    )
    distance = great_circle_distance(F.col("old_place"), position).alias("distance_m")
    moves_df = lagged_df.select(
        "point_code", "last_seen_before", "moved_by", "latitude", "longitude", distance
    )
    return moves_df.filter(F.col("distance_m") > tolerance_m)


def _aggregate_source_cells(records: DataFrame) -> DataFrame:
    """Compute source row counts and the log mean `shift` per measure and cell. Invalid records go in a null cell with no shift."""
    is_valid = is_plausible() & is_positive_uncensored() & F.isnotnull("point_code")
    cell = F.when(
        is_valid,
        F.struct("point_code", "material", F.month("sampled_at").alias("month")),
    )
    yearly_df = records.groupBy(
        *MEASURE_KEY, cell.alias("cell"), "source_format", "source_year"
    ).agg(
        F.count("*").alias("rows"),
        F.avg(F.when(is_valid, F.log("result_value"))).alias("level"),
    )
    source_conditions = {
        source: F.col("source_format") == source for source in ("legacy", "api")
    }
    legacy, api = (
        F.when(is_source, F.struct("source_year", "level"))
        for is_source in source_conditions.values()
    )
    count_aggs = (
        F.sum(F.col("rows") * is_source.cast("int")).alias(f"{name}_rows")
        for name, is_source in source_conditions.items()
    )
    shift = F.min(api)["level"] - F.max(legacy)["level"]
    return (
        yearly_df.groupBy(*MEASURE_KEY, "cell")
        .agg(*count_aggs, shift.alias("shift"))
        .drop("cell")
    )


def source_continuity(records: DataFrame) -> DataFrame:
    """Return each source's row count and the API-to-legacy level ratio per test and unit.

    Records are grouped into cells by point, material and calendar month. Each cell compares the geometric mean of its
    first API year with that of its last legacy year. `level_ratio` is the median, on a log scale, over the
    `paired_cells` that have both, using only plausible, positive, uncensored results. A test name or unit spelled
    differently in each source yields two rows, one per source. Null is treated as a distinct value.
    """
    # Wrap the join key in a struct to make the join null-safe: null struct fields compare equal, unlike plain keys.
    cells_df = materialise(
        _aggregate_source_cells(records)
        .withColumn("measure", F.struct(*MEASURE_KEY))
        .drop(*MEASURE_KEY)
    )
    counts_df = cells_df.groupBy("measure").agg(
        *(F.sum(name).alias(name) for name in ("legacy_rows", "api_rows")),
        F.count("shift").alias("paired_cells"),
    )
    shift_counts_df = count_values(
        cells_df.filter(F.isnotnull("shift")), ["measure"], F.col("shift")
    )
    medians_df = apply_by_group_size(
        shift_counts_df,
        ["measure"],
        lambda df, group_ops: group_ops.quantiles(df, {"median": 0.5}),
    )
    ratio = F.exp("median").alias("level_ratio")
    return counts_df.join(medians_df, "measure", "left").select(
        "measure.*", *counts_df.columns[1:], ratio
    )
