"""Jobs that process delivered CSV files from their raw bytes."""

from pyspark.sql import DataFrame, SparkSession

from weirline.config import Settings
from weirline.plans import archives
from weirline.scaling.execution import new_temp_path
from weirline.sources import csv_files, manifest
from weirline.sources.tables import SourceTables

# A delivered archive covers four years, and is too small for a minimum test count to make sense.
DELIVERY_SETTINGS = Settings(years=range(2023, 2027), min_test_count=0)


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from files with a valid header, regardless of column order, quoting and encoding."""
    return csv_files.read_records(
        csv_files.pieces_of(SourceTables(spark, data_dir).files)
    )


def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file's header and return the result with any offending columns."""
    files = csv_files.with_header(
        SourceTables(spark, data_dir).files.filter(csv_files.is_source_file())
    )
    return csv_files.check_headers(files).select(
        "file_id", "verdict", "problem_columns"
    )


def fingerprint_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's size, SHA-256 checksum and encoding, so that a frozen snapshot can be verified later."""
    return csv_files.fingerprint(SourceTables(spark, data_dir).files).select(
        "file_id", "size_bytes", "sha256", "encoding"
    )


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's record count and its observed date range and years."""
    profiles = csv_files.profile(
        csv_files.pieces_of(SourceTables(spark, data_dir).files)
    )
    return profiles.select(
        "file_id", "raw_rows", "first_at", "last_at", "observed_years"
    )


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each archive's manifest of accepted, selected, missing and byte-identical duplicate files, with reasons."""
    return archives.archive_manifest(
        SourceTables(spark, data_dir).files, DELIVERY_SETTINGS
    ).select(*manifest.MANIFEST_COLUMNS)


def raw_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted file's size and checksum are unchanged between the start and end of a run."""
    tables = SourceTables(spark, data_dir)
    initial_manifest = archives.archive_manifest(tables.files, DELIVERY_SETTINGS)
    return manifest.check_integrity(
        initial_manifest, manifest.final_states(tables.rewrites)
    )


def release_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every valid archive, and return each archive's metrics or failure reason."""
    tables = SourceTables(spark, data_dir)
    output = output or new_temp_path(spark, "archives")
    return archives.release_archives(
        tables.files, tables.rewrites, output, DELIVERY_SETTINGS, tables.rules
    ).run.read("outcomes")
