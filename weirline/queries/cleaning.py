"""Standalone jobs for each cleaning step, from raw strings to final records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.building import all_not_null
from weirline.operators import adapters, audit, categories, records, screening
from weirline.plans.snapshot import Snapshot
from weirline.scaling.execution import filter_without_pushdown
from weirline.sources.tables import SourceTables

_ROW_KEY = ("source_format", "row_id")


def parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or unparseable dates and numbers by source file and field."""
    tables = SourceTables(spark, data_dir)
    return audit.audit_parsing(tables.legacy, tables.api)


def canonical_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy rows to the canonical schema."""
    return adapters.adapt_legacy(SourceTables(spark, data_dir).legacy).select(
        *adapters.LEGACY_COLUMNS
    )


def canonical_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert API rows to the canonical schema, extracting qualifiers and abbreviating units."""
    tables = SourceTables(spark, data_dir)
    return adapters.adapt_api(tables.api, tables.rules).select(*adapters.API_COLUMNS)


def test_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per test across both sources and flag the tests that are frequent enough to retain."""
    snapshot = Snapshot.from_tables(spark, data_dir)
    return screening.count_tests(snapshot.canonical, snapshot.settings)


def screen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's `drop_reason`: the first rule that drops it, or null if it is retained."""
    return Snapshot.from_tables(spark, data_dir).screened.select(
        *_ROW_KEY, "drop_reason"
    )


def standardise_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's result in standard units, with its conversion code."""
    standardised = records.standardise(Snapshot.from_tables(spark, data_dir).canonical)
    return standardised.select(
        *_ROW_KEY, "test_name", "result_value", "unit", "conversion_code"
    )


def flag_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw row is physically implausible given its value, unit and qualifier."""
    standardised = records.standardise(Snapshot.from_tables(spark, data_dir).canonical)
    return records.flag_plausibility(standardised).select(
        *_ROW_KEY, "plausibility_flag"
    )


def grid_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct grid position in the legacy source with its row count, latitude and longitude."""
    legacy = adapters.adapt_legacy(SourceTables(spark, data_dir).legacy)
    positions = legacy.groupBy("easting", "northing").agg(
        F.count("*").alias("row_count")
    )
    return records.with_wgs84_coordinates(
        filter_without_pushdown(positions, all_not_null("easting", "northing"))
    )


def final_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean, deduplicated records, with identifiers and provenance, that feed releases and statistics."""
    return Snapshot.from_tables(spark, data_dir, workbook="routine").final_records


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a category lookup table with one row per workbook and normalised test name."""
    return categories.category_dimension(SourceTables(spark, data_dir).workbooks)


def category_workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each category workbook and return its audit metrics."""
    return categories.audit_workbooks(SourceTables(spark, data_dir).workbooks)


def unreviewed_analytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each workbook, list the retained analytes that have no category, regardless of their frequency."""
    screened = Snapshot.from_tables(spark, data_dir, min_test_count=0).screened
    return audit.unreviewed_analytes(screened, SourceTables(spark, data_dir).workbooks)


def unitless_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which unitless API tests are on the allow-list and which are pending review."""
    snapshot = Snapshot.from_tables(spark, data_dir, min_test_count=0)
    return audit.unitless_review(
        snapshot.screened.filter(F.col("source_format") == "api"), snapshot.rules
    )
