"""Reconciliation checks across duplicate records, downloads and sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.config import Settings
from weirline.operators import comparisons, identity
from weirline.operators.adapters import adapt_api, adapt_legacy, union_sources
from weirline.operators.screening import apply_screening_rules
from weirline.plans.snapshot import Snapshot
from weirline.sources.tables import SourceTables


def _union_with_later_downloads(
    tables: SourceTables, details: bool = True
) -> DataFrame:
    """Union the canonical rows of the frozen snapshot and later downloads, flagging the latter with `is_later`."""
    api_df = tables.api.unionByName(
        tables.refresh.withColumn("is_later", F.lit(True)), allowMissingColumns=True
    )
    return union_sources(tables.legacy, api_df, tables.rules, details)


def repeated_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated source records, including later downloads, and whether the duplicates conflict."""
    return identity.repeated_identities(
        _union_with_later_downloads(SourceTables(spark, data_dir))
    )


def conflict_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that differ between conflicting duplicates of a source record."""
    return identity.diff_conflicting_records(
        _union_with_later_downloads(SourceTables(spark, data_dir))
    )


def release_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the release gates on the frozen snapshot, with and without the later downloads."""
    tables = SourceTables(spark, data_dir)
    frozen, refreshed = "frozen", "refreshed"
    snapshot_names = F.when(F.col("is_later"), F.lit([refreshed])).otherwise(
        F.lit([frozen, refreshed])
    )
    df = _union_with_later_downloads(tables, details=False).withColumn(
        "snapshot", F.explode(snapshot_names)
    )
    return identity.evaluate_release_gates(
        apply_screening_rules(df, tables.rules, Settings(), scope=["snapshot"]),
        [frozen, refreshed],
    )


def observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean record's cross-source observation key and replicate count."""
    return identity.count_observation_keys(
        Snapshot.from_tables(spark, data_dir).records
    )


def cutover_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each legacy row dropped at the cutover has a match in the API, and whether the values agree."""
    tables = SourceTables(spark, data_dir)
    return comparisons.cutover_recovery(
        adapt_legacy(tables.legacy), adapt_api(tables.api, tables.rules), Settings()
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the later downloads against the frozen snapshot to find new and corrected records."""
    tables = SourceTables(spark, data_dir)
    return comparisons.diff_refreshed_records(
        adapt_api(tables.api, tables.rules), adapt_api(tables.refresh, tables.rules)
    )
