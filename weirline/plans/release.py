"""The release job: validate a snapshot, write the sorted dataset and its reports, and publish them atomically."""

import hashlib
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from weirline.config import CleaningRules, Settings
from weirline.functions.building import select_existing_columns
from weirline.functions.keys import row_hashes
from weirline.functions.text import empty_as_null
from weirline.operators import audit, statistics
from weirline.operators.categories import audit_workbooks
from weirline.operators.identity import (
    QUALITY_GATES,
    DuplicateRecords,
    diff_conflicting_records,
    gate_totals,
)
from weirline.operators.records import RECORD_KEY, VALUE_COLUMNS, ensure_category
from weirline.operators.screening import CUTOVER_REASONS, DROP_REASONS
from weirline.plans.publication import (
    IDENTIFIED_RECORDS_TABLE,
    Release,
    ReportOptions,
    ReportTables,
    counts_table,
    row_to_json_dict,
    get_release_store,
)
from weirline.plans.snapshot import Snapshot
from weirline.plans.trail import published_values, stage_trail, surviving_rows
from weirline.scaling.execution import (
    checkpoint_scope,
    range_sort_by_day,
    run_in_parallel,
    limit_scan_partition_size,
)
from weirline.sources import datasets
from weirline.sources.layouts import API_LAYOUT, LEGACY_LAYOUT

_DEDUP_METRICS = (
    "repeated_identities",
    "clean_rows",
    "final_rows",
    "duplicates_removed",
)


def _get_workbook_categories(snapshot: Snapshot) -> DataFrame:
    """Return the snapshot's categories with a constant `workbook` column, which the audits require."""
    return snapshot.workbook.selectExpr(
        "'categories' AS workbook", "test_name", "category"
    )


def _check_workbook(release: Release, snapshot: Snapshot) -> None:
    if snapshot.workbook is None:
        return
    audit_row = audit_workbooks(_get_workbook_categories(snapshot)).first()
    metrics = release.summary["workbook"] = (
        row_to_json_dict(audit_row) if audit_row else {}
    )
    release.check(
        "invalid_workbook",
        metrics.get("is_valid", False),
        f"empty, blank or contradictory: {metrics}",
    )
    if snapshot.settings.mode == "contaminants":
        release.check(
            "no_contaminants",
            metrics.get("contaminant_keys", 0) > 0,
            "the workbook names no contaminant",
        )


def _check_unreviewed_analytes(
    release: Release, snapshot: Snapshot, screened: DataFrame
) -> None:
    if snapshot.settings.mode == "contaminants":
        name = "unreviewed_analytes"
        analytes = screened.withColumn("test_code", F.col("unreviewed_code"))
        unreviewed_count = release.run.replace(
            name,
            audit.unreviewed_analytes(analytes, _get_workbook_categories(snapshot)),
        ).count()
        release.check(
            name,
            unreviewed_count == 0,
            f"{unreviewed_count} analytes have no category; see the table of this name",
        )


def _check_gates(release: Release, snapshot: Snapshot, screened: DataFrame) -> dict:
    totals = row_to_json_dict(gate_totals(screened).first())
    for gate in QUALITY_GATES:
        release.check(gate, totals[gate] == 0, f"{totals[gate]} found")
    if totals["identity_conflicts"]:
        release.run.replace(
            "identity_conflicts", diff_conflicting_records(snapshot.canonical)
        )
    return totals


def _write_comparison_artifacts(
    release: Release, snapshot: Snapshot, records: DataFrame
) -> None:
    """Store the records with their identifiers, plus rule and workbook fingerprints, for comparing releases later."""
    release.run.replace(
        IDENTIFIED_RECORDS_TABLE,
        select_existing_columns(records, [*RECORD_KEY, *datasets.OUTPUT_HEADERS]),
    )
    config = vars(snapshot.rules) | {
        "workbook": (
            None if snapshot.workbook is None else _get_workbook_categories(snapshot)
        )
    }
    release.summary["fingerprints"] = {
        name: _fingerprint(value) for name, value in config.items() if value is not None
    }


def _count_rows_per_day(df: DataFrame) -> dict[date, int]:
    """Return row counts per day, sorted by date. The collected result is bounded by the days in the requested years."""
    return dict(sorted(df.groupBy(F.col("sampled_at").cast("date")).count().collect()))


def _stage_dataset(
    release: Release, snapshot: Snapshot, screened: DataFrame, reports: ReportOptions
) -> Row:
    """Write the dataset in both output formats and return its coverage metrics.

    Published values are derived once, after the sort, which only needs the daily row counts up front.
    """
    spark = screened.sparkSession
    retained_rows = surviving_rows(screened, store=True)
    daily_counts, records = run_in_parallel(
        spark,
        lambda: _count_rows_per_day(retained_rows),
        lambda: ensure_category(retained_rows, snapshot.workbook),
    )
    year_bounds = (
        str(bound_fn(daily_counts).year) for bound_fn in (min, max) if daily_counts
    )
    file_stem = "_".join(["clean", snapshot.settings.mode, *year_bounds])
    projected = select_existing_columns(
        records, [*RECORD_KEY, *VALUE_COLUMNS, "category"]
    )
    sorted_records = published_values(
        range_sort_by_day(
            projected, datasets.get_sort_keys(), F.col("sampled_at"), daily_counts
        )
    )
    run_in_parallel(
        spark,
        lambda: datasets.write_sorted_dataset(
            release.run,
            file_stem,
            datasets.to_output_columns(sorted_records, datasets.OUTPUT_HEADERS),
        ),
        *(
            [
                partial(
                    _write_comparison_artifacts,
                    release,
                    snapshot,
                    published_values(records),
                )
            ]
            if reports.identifiers
            else []
        ),
    )
    release.note(f"staged {file_stem}")
    # Point codes aren't published, so union them in as extra rows. Their null columns don't affect the other metrics.
    point_codes = retained_rows.select(
        empty_as_null(F.col("point_code")).alias("point_code")
    ).distinct()
    dataset = datasets.to_internal_columns(datasets.read_parquet(release.run))
    return statistics.summarise_coverage(
        dataset.unionByName(point_codes, allowMissingColumns=True)
    ).collect()[0]


def _statistics_tables(dataset: DataFrame, coverage: DataFrame) -> ReportTables:
    builders = {
        "test_statistics": statistics.statistics_by_test,
        "type_test_statistics": statistics.statistics_by_type,
        "seasonal_statistics": statistics.statistics_by_season,
        "rows_per_year": statistics.rows_per_year,
        "flags_by_test": statistics.flags_by_test,
    }
    if "category" in dataset.columns:
        builders["rows_per_category"] = statistics.rows_per_category
    return {name: partial(builder, dataset) for name, builder in builders.items()} | {
        "dataset_coverage": lambda: coverage
    }


def _quality_tables(
    summary: dict, snapshot: Snapshot, screened: DataFrame, dataset: DataFrame
) -> ReportTables:
    build_counts_table = partial(counts_table, screened.sparkSession)
    return {
        "drop_audit": lambda: build_counts_table(summary["drop_counts"]).unpivot(
            [], None, "qa_step", "row_count"
        ),
        "integration_counts": lambda: build_counts_table(summary["integration_counts"]),
        "dedup_summary": lambda: build_counts_table(
            {name: summary["data_quality"][name] for name in _DEDUP_METRICS}
        ),
        "unit_crosswalk": lambda: audit.unit_crosswalk(screened),
        "source_file_summary": lambda: audit.source_file_summary(
            screened, snapshot.settings
        ),
        "top_values": lambda: statistics.top_values(dataset),
    }


def _stage_outputs(
    release: Release,
    snapshot: Snapshot,
    screened: DataFrame,
    counts: dict,
    reports: ReportOptions,
) -> None:
    coverage, totals, _ = run_in_parallel(
        release.run.spark,
        lambda: _stage_dataset(release, snapshot, screened, reports),
        lambda: _check_gates(release, snapshot, screened),
        lambda: _check_unreviewed_analytes(release, snapshot, screened),
    )
    duplicate_count = totals["duplicates_removed"]
    raw_count = totals["raw_rows"]
    drop_counts = {reason: counts[reason] for reason in DROP_REASONS} | {
        "duplicates_removed": duplicate_count
    }
    integration_counts = {
        name: count for name, count in counts.items() if name not in DROP_REASONS
    }
    quality_metrics = totals | row_to_json_dict(coverage)
    release.summary.update(
        drop_counts=drop_counts,
        integration_counts=integration_counts,
        data_quality=quality_metrics,
    )
    release.note(
        f"dropped {drop_counts}; at the change of source {integration_counts}; quality {quality_metrics}"
    )

    reconciled_count = (
        sum(drop_counts.values())
        + sum(integration_counts[reason] for reason in CUTOVER_REASONS)
        + quality_metrics["final_rows"]
    )
    release.check(
        "rows_unaccounted",
        reconciled_count == raw_count,
        f"{reconciled_count} of {raw_count} raw rows are accounted for",
    )

    tables = {}
    dataset = datasets.to_internal_columns(datasets.read_parquet(release.run))
    if reports.statistics:
        coverage_table = counts_table(
            release.run.spark, row_to_json_dict(coverage), times=("first_at", "last_at")
        )
        tables |= _statistics_tables(
            dataset,
            statistics.with_run_metadata(
                coverage_table, duplicate_count, snapshot.settings.mode
            ),
        )
    if reports.quality:
        tables |= _quality_tables(release.summary, snapshot, screened, dataset)
    release.write_tables(tables)


def stage(release: Release, snapshot: Snapshot, reports: ReportOptions) -> None:
    """Validate a snapshot, stage its dataset and reports in the release, and run all quality checks.

    Populates "drop_counts", "integration_counts" and "data_quality" in the release summary.
    """
    # Copy the snapshot so that the caller's instance doesn't cache lookups that are only valid during this job.
    spark, snapshot = release.run.spark, replace(snapshot)
    with checkpoint_scope(spark), limit_scan_partition_size(spark):
        outline = snapshot.outline
        screened, duplicates, _ = run_in_parallel(
            spark,
            lambda: snapshot.screened_outline,
            lambda: DuplicateRecords(outline),
            lambda: _check_workbook(release, snapshot),
        )
        _stage_outputs(
            release,
            snapshot,
            *stage_trail(screened, duplicates, snapshot.settings),
            reports,
        )


def _hash_table_content(df: DataFrame) -> str:
    """Fingerprint a DataFrame's schema and rows, ignoring row order. Takes one pass and does not shuffle the rows."""
    row_json = F.to_json(
        F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "row").cast("decimal(20, 0)"))
        for seed in range(2)
    )
    return repr(
        (
            df.dtypes,
            *df.select(row_json.alias("row")).agg(F.count("*"), *hash_sums).first(),
        )
    )


def _fingerprint(*parts) -> str:
    contents = [
        _hash_table_content(part) if isinstance(part, DataFrame) else part
        for part in parts
    ]
    return hashlib.sha256(repr(contents).encode()).hexdigest()


def compute_work_id(
    settings: Settings, rules: CleaningRules, reports: ReportOptions, *inputs
) -> str:
    """Return a fingerprint that two runs share only if their configuration and input data are identical."""
    # Inputs are large, and hashing their values directly is much cheaper than serialising each row to JSON first.
    schemas = [part.dtypes for part in inputs if isinstance(part, DataFrame)]
    hashed_inputs = (
        part.select(row_hashes(part.schema)) if isinstance(part, DataFrame) else part
        for part in inputs
    )
    return _fingerprint(
        settings, reports, *vars(rules).values(), schemas, *hashed_inputs
    )


def stage_release(
    snapshot: Snapshot,
    output: str,
    reports: ReportOptions = ReportOptions(),
    resumable: bool = False,
) -> Release:
    """Stage a complete release under `output` without publishing it.

    A `resumable` run first fingerprints its inputs, which costs one extra scan. If a resumable run with identical
    inputs was interrupted after staging, it is resumed and its staged outputs are reused.
    """
    LEGACY_LAYOUT.conform(snapshot.legacy)
    API_LAYOUT.conform(snapshot.api)
    inputs = snapshot.legacy, snapshot.api, snapshot.workbook
    work_id = (
        compute_work_id(snapshot.settings, snapshot.rules, reports, *inputs)
        if resumable
        else None
    )
    store = get_release_store(
        snapshot.legacy.sparkSession, output, snapshot.settings.mode
    )
    release = Release.begin(store, snapshot.settings.as_record(), reports, work_id)
    if not release.is_staged:
        stage(release, snapshot, reports)
        if not release.failures:
            release.run.mark_staged()
    return release


def publish_release(
    snapshot: Snapshot,
    output: str,
    reports: ReportOptions = ReportOptions(),
    resumable: bool = False,
) -> Release:
    """Stage a release and publish it if every check passes. Otherwise the previous release remains current."""
    return stage_release(snapshot, output, reports, resumable).publish()
