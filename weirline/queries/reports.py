"""Statistics and data quality reports for a release, each computed independently from the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.operators import audit, statistics
from weirline.plans.snapshot import Snapshot


def test_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of clean results by test and unit, with exact quantiles."""
    return statistics.statistics_by_test(Snapshot.from_tables(spark, data_dir).records)


def type_test_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each test's results by water type."""
    return statistics.statistics_by_type(Snapshot.from_tables(spark, data_dir).records)


def seasonal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each test's results by season."""
    return statistics.statistics_by_season(
        Snapshot.from_tables(spark, data_dir).records
    )


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean records per calendar year."""
    return statistics.rows_per_year(Snapshot.from_tables(spark, data_dir).records)


def rows_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of clean records in each category of the routine workbook."""
    return statistics.rows_per_category(
        Snapshot.from_tables(spark, data_dir, workbook="routine").records
    )


def dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row coverage summary of the clean dataset."""
    snapshot = Snapshot.from_tables(spark, data_dir)
    valid_count = snapshot.screened.agg(F.count_if(F.isnull("drop_reason"))).scalar()
    coverage_df = statistics.summarise_coverage(snapshot.located_records)
    return statistics.with_run_metadata(
        coverage_df, valid_count - F.col("final_rows"), snapshot.settings.mode
    )


def flags_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results flagged as implausible by test and unit."""
    return statistics.flags_by_test(Snapshot.from_tables(spark, data_dir).records)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent water types, tests and units."""
    return statistics.top_values(Snapshot.from_tables(spark, data_dir).records)


def drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows dropped at each cleaning step."""
    return audit.drop_audit(Snapshot.from_tables(spark, data_dir).screened)


def integration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by the source cutover and the API results that have a qualifier."""
    snapshot = Snapshot.from_tables(spark, data_dir)
    return audit.integration_counts(snapshot.canonical, snapshot.settings)


def unit_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw unit label is mapped and which labels have no reviewed mapping."""
    return audit.unit_crosswalk(Snapshot.from_tables(spark, data_dir).canonical)


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row retention after cleaning for each source file."""
    snapshot = Snapshot.from_tables(spark, data_dir)
    return audit.source_file_summary(snapshot.screened, snapshot.settings)


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated source records and the rows removed by deduplication."""
    return audit.dedup_summary(Snapshot.from_tables(spark, data_dir).screened)
