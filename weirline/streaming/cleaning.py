"""Streaming cleaning and deduplication of API downloads, so that each source record is ingested exactly once.

The state store counts the valid copies of each record id. It is populated by a regular aggregation, so copies are
pre-aggregated before the shuffle and the cost of a batch doesn't grow with history. The minimum test count filter
requires the full archive and isn't applied.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.config import CleaningRules, Settings
from weirline.functions.text import is_non_empty
from weirline.operators.adapters import adapt_api
from weirline.operators.records import (
    RECORD_KEY,
    VALUE_COLUMNS,
    finalise_records,
    is_publishable,
    with_wgs84_coordinates,
)
from weirline.operators.screening import apply_screening_rules
from weirline.scaling.execution import run_in_parallel, filter_without_pushdown
from weirline.sources.store import Transaction
from weirline.streaming.runner import StreamJob

RECORD_COLUMNS = (
    "record_id",
    "source_file",
    "point_code",
    "point_label",
    "material",
    "sampled_at",
    "test_name",
    "result_value",
    "qualifier",
    "unit",
    "season",
    "source_year",
    "latitude",
    "longitude",
    "plausibility_flag",
)

_BATCH_COLUMNS = (
    *RECORD_KEY,
    "source_file",
    *(name for name in VALUE_COLUMNS if name not in ("easting", "northing")),
)
_QUARANTINE_COLUMNS = (
    "row_id",
    "source_file",
    "record_id",
    "point_code",
    "sample_time",
    "material",
    "test_name",
    "raw_result",
    "raw_unit",
)


def _screen_and_count_copies(
    raw_df: DataFrame, rules: CleaningRules, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Union each batch's screened rows with a running count, `copies_so_far`, per record with a valid copy in it."""
    screened_df = apply_screening_rules(
        adapt_api(raw_df, rules), rules, replace(settings, min_test_count=0)
    )
    counts_df = (
        filter_without_pushdown(screened_df, is_publishable())
        .groupBy("record_id")
        .agg(F.count("*").alias("copies_so_far"))
    )
    rejection_reason = F.coalesce(
        "drop_reason", F.when(~is_non_empty(F.col("record_id")), "blank_record_id")
    )
    rows_df = screened_df.select(
        *dict.fromkeys(["row_id", "record_id", *columns]),
        rejection_reason.alias("rejection")
    )
    return rows_df.unionByName(counts_df, allowMissingColumns=True)


def _with_outcome(batch: DataFrame) -> DataFrame:
    """Return the batch's data rows with an `outcome` column: 'published', 'duplicate' or the rejection reason.

    A record is new if all its valid copies so far are in this batch. The copy with the lowest `row_id` is published.
    """
    is_new = F.count("row_id") == F.max("copies_so_far")
    by_record = batch.filter(F.isnull("rejection")).groupBy("record_id")
    first_seen_df = (
        by_record.agg(F.min("row_id").alias("row_id"), is_new.alias("is_claim"))
        .filter("is_claim")
        .drop("record_id")
    )
    rows_df = batch.filter(F.isnull("copies_so_far")).join(
        first_seen_df, "row_id", "left"
    )
    dedup_outcome = F.when(F.col("is_claim"), "published").otherwise("duplicate")
    return rows_df.withColumn("outcome", F.coalesce("rejection", dedup_outcome))


def _get_new_records(
    batch: DataFrame, workbook_df: DataFrame | None = None
) -> DataFrame:
    return finalise_records(_with_outcome(batch).filter("is_claim"), workbook_df)


def for_each_new_record_batch(
    raw_df: DataFrame,
    rules: CleaningRules,
    settings: Settings,
    process_batch: Callable[[DataFrame, Transaction], None],
) -> StreamJob:
    """Build a job that calls `process_batch` with each micro-batch's previously unseen clean records."""
    changes_df = _screen_and_count_copies(
        raw_df, rules, settings, [*_BATCH_COLUMNS, "point_region"]
    )
    return StreamJob(
        changes_df, lambda batch, run: process_batch(_get_new_records(batch), run)
    )


def clean_downloads(
    raw_df: DataFrame,
    rules: CleaningRules = CleaningRules(),
    settings: Settings = Settings(),
    workbook_df: DataFrame | None = None,
) -> StreamJob:
    """Build a job that appends new clean records to `records`, and rejected rows with their reason to `quarantine`."""
    columns = RECORD_COLUMNS if workbook_df is None else (*RECORD_COLUMNS, "category")

    def append_batch(batch: DataFrame, run: Transaction) -> None:
        rejected_df = batch.filter(F.isnotnull("rejection")).select(
            *_QUARANTINE_COLUMNS, F.col("rejection").alias("reason")
        )
        run_in_parallel(
            run.spark,
            lambda: run.append(
                "records",
                with_wgs84_coordinates(_get_new_records(batch, workbook_df)).select(
                    *columns
                ),
            ),
            lambda: run.append("quarantine", rejected_df),
        )

    return StreamJob(
        _screen_and_count_copies(
            raw_df, rules, settings, [*_BATCH_COLUMNS, *_QUARANTINE_COLUMNS]
        ),
        append_batch,
    )


def audit_downloads(
    raw_df: DataFrame,
    rules: CleaningRules = CleaningRules(),
    settings: Settings = Settings(),
) -> StreamJob:
    """Build a job that maintains the `outcomes` table of row counts per source file and outcome."""

    def update_counts(batch: DataFrame, run: Transaction) -> None:
        outcomes_df = _with_outcome(batch).select(
            "source_file", "outcome", F.lit(1).cast("long").alias("row_count")
        )
        grouped = run.with_stored("outcomes", outcomes_df).groupBy(
            "source_file", "outcome"
        )
        run.replace("outcomes", grouped.agg(F.sum("row_count").alias("row_count")))

    return StreamJob(
        _screen_and_count_copies(raw_df, rules, settings, ["source_file"]),
        update_counts,
    )
