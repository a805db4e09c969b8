"""Jobs for the first-generation (v1) dataset and its reports, kept for backward compatibility."""

from pyspark.sql import DataFrame, SparkSession

from weirline.config import Settings, V1Settings
from weirline.operators import comparisons, statistics, v1, v1_reports
from weirline.plans import v1_release
from weirline.plans.publication import DATASET_ONLY, Release, ReportOptions
from weirline.plans.snapshot import V1Snapshot
from weirline.scaling.execution import new_temp_path, materialise
from weirline.sources import year_files
from weirline.sources.csv_files import pieces_of
from weirline.sources.store import VersionedStore
from weirline.sources.tables import SourceTables


def _publish_and_get_rows(snapshot: V1Snapshot, output: str | None) -> DataFrame:
    output = output or new_temp_path(snapshot.legacy.sparkSession, "release")
    return v1_release.publish_v1_release(snapshot, output, DATASET_ONLY)[1]


def _begin_report(spark: SparkSession, output: str | None) -> Release:
    return Release.begin(
        VersionedStore(spark, output or new_temp_path(spark, "report")),
        V1Settings().as_record(),
        ReportOptions(),
    )


def v1_release_full(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the v1 dataset of all frequent tests and return its rows."""
    return _publish_and_get_rows(
        V1Snapshot.from_tables(spark, data_dir, workbook="routine"), output
    )


def v1_release_electrochemistry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the v1 electrochemistry dataset and return its rows."""
    return _publish_and_get_rows(
        V1Snapshot.from_tables(
            spark, data_dir, workbook="routine", mode="electrochemistry"
        ),
        output,
    )


def v1_release_contaminants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the v1 dataset of tests that the workbook classifies as contaminants and return its rows."""
    return _publish_and_get_rows(
        V1Snapshot.from_tables(
            spark, data_dir, workbook="reviewed", mode="contaminants"
        ),
        output,
    )


def v1_report_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the v1 dataset with all its reports and return each table's row count."""
    snapshot = V1Snapshot.from_tables(spark, data_dir, workbook="routine")
    release, _ = v1_release.publish_v1_release(
        snapshot, output or new_temp_path(spark, "release")
    )
    return release.table_sizes()


def v1_release_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the v1 dataset for every delivered archive and return per-archive metrics."""
    tables = SourceTables(spark, data_dir)
    output = output or new_temp_path(spark, "archives")
    release = v1_release.release_v1_archives(
        tables.files, output, V1Settings(min_test_count=0), tables.rules
    )
    return release.run.read("outcomes")


def v1_year_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the file the v1 job selects for each archive and year, and report archives with no matching file."""
    files = SourceTables(spark, data_dir).files
    report = _begin_report(spark, output)
    selected_files = year_files.pick_year_files(files, V1Settings().years)
    v1_release.report_missing_archives(report, files, selected_files)
    report.publish()
    return year_files.summarise(pieces_of(selected_files))


def v1_test_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw legacy rows per exact test name and flag the tests that the v1 job retains."""
    return v1.count_tests(
        v1.adapt_legacy_rows(SourceTables(spark, data_dir).legacy), V1Settings()
    )


def v1_screen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy row's drop reason, date and season under the v1 rules."""
    screened = V1Snapshot.from_tables(spark, data_dir).screened
    return screened.select(
        "row_id", "drop_reason", "sampled_at", "season", "source_year"
    )


def v1_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each legacy result to v1 standard units, which also merges near-equivalent units."""
    standardised = v1.standardise(
        v1.adapt_legacy_rows(SourceTables(spark, data_dir).legacy)
    )
    return standardised.select("row_id", "test_name", "result_value", "unit")


def v1_flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each legacy result is outside the v1 range for its test."""
    return v1.flag_outliers(v1_standardise(spark, data_dir)).select(
        "row_id", "outlier_flag"
    )


def v1_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the v1 statistics by test, water type and season, and return the unrounded values."""
    stats = materialise(
        v1_reports.statistics(
            V1Snapshot.from_tables(spark, data_dir, workbook="routine").records
        )
    )
    report = _begin_report(spark, output)
    report.write_tables(v1_release.statistics_sheets(stats))
    report.publish()
    return stats


def v1_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise v1 outliers by test and water type."""
    return v1_reports.outlier_summary(V1Snapshot.from_tables(spark, data_dir).records)


def v1_quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage metrics and quality check results for the v1 dataset."""
    return v1_reports.quality_overview(
        V1Snapshot.from_tables(spark, data_dir, workbook="routine").located_records
    )


def v1_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each v1 rule."""
    return v1_reports.drop_audit(V1Snapshot.from_tables(spark, data_dir).screened)


def v1_rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count v1 rows per year, falling back to the source file's year for rows with no date."""
    return statistics.rows_per_year(V1Snapshot.from_tables(spark, data_dir).records)


def v1_rows_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of v1 rows in each category."""
    return statistics.rows_per_category(
        V1Snapshot.from_tables(spark, data_dir, workbook="routine").records
    )


def v1_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent water types, tests and units in the v1 dataset."""
    return statistics.top_values(V1Snapshot.from_tables(spark, data_dir).records)


def v1_source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows retained from each yearly file under the v1 rules."""
    return v1_reports.source_file_summary(
        V1Snapshot.from_tables(spark, data_dir).screened
    )


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the drop reasons, units and flags of legacy rows between the v1 and current rules."""
    tables = SourceTables(spark, data_dir)
    return comparisons.compare_generations(
        tables.legacy, tables.api, tables.rules, V1Settings(), Settings()
    )
