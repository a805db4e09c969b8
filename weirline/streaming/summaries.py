"""Summary tables maintained incrementally from the stream of new clean records.

Each batch is pre-aggregated. The monthly statistics then overwrite only the affected month partitions. The other
tables, whose keys can appear in any batch, are merge-on-read: batches append, and readers merge uncompacted rows.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.analysis.selection import SERIES_KEY, is_plausible, sample_day
from weirline.config import CleaningRules, Settings
from weirline.functions.building import all_not_null
from weirline.functions.text import empty_as_null
from weirline.plans.incremental import distinct_parts
from weirline.scaling.execution import filter_without_pushdown, materialise
from weirline.scaling.groups import first_per_key
from weirline.sources.store import Transaction, VersionView
from weirline.streaming.cleaning import for_each_new_record_batch
from weirline.streaming.runner import StreamJob

MONTH_KEY = ("month_start", "point_region", "test_name", "unit")


def _merge_monthly_statistics(partial_stats_df: DataFrame) -> DataFrame:
    return partial_stats_df.groupBy(*MONTH_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "qualified_rows", "flagged_rows")
        ),
        (F.sum(F.col("mean_value") * F.col("row_count")) / F.sum("row_count")).alias(
            "mean_value"
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def monthly_statistics(
    raw_df: DataFrame,
    rules: CleaningRules = CleaningRules(),
    settings: Settings = Settings(),
) -> StreamJob:
    """Build a job that maintains the `monthly_statistics` table per region, test and unit.

    Late-arriving records are counted in the month they were sampled.
    """

    def update_statistics(records_df: DataFrame, run: Transaction) -> None:
        row_stats_df = records_df.withColumns(
            {
                "month_start": F.trunc(sample_day(), "month"),
                "point_region": empty_as_null(F.col("point_region")),
                "row_count": F.lit(1),
                "qualified_rows": F.isnotnull("qualifier").cast("int"),
                "flagged_rows": F.col("plausibility_flag").cast("int"),
                **{
                    name: F.col("result_value")
                    for name in ("mean_value", "min_value", "max_value")
                },
            }
        )
        changes_df = materialise(_merge_monthly_statistics(row_stats_df))
        name = "monthly_statistics"
        month = F.col("month_start")
        run.replace_parts(
            name,
            _merge_monthly_statistics(
                run.with_stored(name, changes_df, distinct_parts(changes_df, month))
            ),
            month,
        )

    return for_each_new_record_batch(raw_df, rules, settings, update_statistics)


def _latest_per_series(readings: DataFrame) -> DataFrame:
    return first_per_key(
        readings, SERIES_KEY, [F.desc("sampled_at"), F.desc("record_id")]
    )


def read_latest_readings(view: VersionView) -> DataFrame:
    """Return the latest reading per series from the table written by `track_latest_readings`."""
    return _latest_per_series(view.read("readings"))


def track_latest_readings(
    raw_df: DataFrame,
    rules: CleaningRules = CleaningRules(),
    settings: Settings = Settings(),
) -> StreamJob:
    """Build a job that tracks the most recently sampled plausible result per series, for `read_latest_readings`."""

    def upsert_readings(records_df: DataFrame, run: Transaction) -> None:
        readings = filter_without_pushdown(
            records_df, is_plausible() & all_not_null(*SERIES_KEY)
        )
        readings = readings.select(
            *SERIES_KEY, "record_id", "sampled_at", "result_value", "qualifier"
        )
        run.append("readings", _latest_per_series(readings), _latest_per_series)

    return for_each_new_record_batch(raw_df, rules, settings, upsert_readings)


def _episode_aggregates() -> list[Column]:
    # Only the few tests with plausibility limits can be flagged, so the collected sets stay small.
    test_names = F.sort_array(F.array_distinct(F.flatten(F.collect_set("tests"))))
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("flagged_rows").alias("flagged_rows"),
        F.size(test_names).cast("long").alias("test_count"),
        test_names.alias("tests"),
    ]


def join_episodes(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionise each sampling point's time spans, merging those that overlap or are less than `gap` apart."""
    window = Window.partitionBy("point_code").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries_df = spans.withColumn(
        "starts", F.col("first_at") >= max_previous_end + F.lit(gap)
    )
    sessionised_df = boundaries_df.withColumn(
        "episode", F.count_if("starts").over(window)
    )
    return (
        sessionised_df.groupBy("point_code", "episode")
        .agg(*_episode_aggregates())
        .drop("episode")
    )


def read_episodes(view: VersionView) -> DataFrame:
    """Return the current episodes from the spans written by `track_plausibility_alerts`."""
    return join_episodes(view.read("spans"), timedelta(days=view.info["gap_days"]))


def track_plausibility_alerts(
    raw_df: DataFrame,
    rules: CleaningRules = CleaningRules(),
    settings: Settings = Settings(),
    gap_days: int = 14,
) -> StreamJob:
    """Build a job that tracks episodes of implausible results per sampling point, for `read_episodes`.

    Consecutive results in an episode are less than `gap_days` apart. A late record may extend an episode or merge two.
    Records are pre-aggregated to one span per day, so the number of days bounds each point's window partition.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    merge_spans = partial(join_episodes, gap=timedelta(days=gap_days))

    def append_spans(records_df: DataFrame, run: Transaction) -> None:
        sampled_at = F.col("sampled_at")
        flagged_df = filter_without_pushdown(
            records_df, ~is_plausible() & F.isnotnull("point_code")
        ).withColumns(
            {
                "first_at": sampled_at,
                "last_at": sampled_at,
                "flagged_rows": F.lit(1),
                "tests": F.array("test_name"),
            }
        )
        daily_spans_df = (
            flagged_df.groupBy("point_code", sample_day().alias("day"))
            .agg(*_episode_aggregates())
            .drop("day")
        )
        run.append("spans", daily_spans_df, merge_spans)
        run.info["gap_days"] = gap_days

    return for_each_new_record_batch(raw_df, rules, settings, append_spans)
