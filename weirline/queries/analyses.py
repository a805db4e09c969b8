"""Spatial, sample-level and time series analyses of the clean dataset."""

from pyspark.sql import DataFrame, SparkSession

from weirline.analysis import (
    baselines,
    censoring,
    comparability,
    grades,
    indices,
    loads,
    mixtures,
    regions,
    samples,
    series,
    sketches,
    stations,
    synonyms,
)
from weirline.plans.snapshot import Snapshot
from weirline.scaling.execution import (
    checkpoint_scope,
    new_temp_path,
    limit_scan_partition_size,
    staged,
)
from weirline.sources.store import VersionedStore
from weirline.sources.tables import SourceTables


def station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a register of sampling points from both sources, with current label, coordinates and period of record."""
    return stations.build_station_register(
        Snapshot.from_tables(spark, data_dir).located_records
    )


def position_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sampling point's coordinates and label across the source cutover."""
    return stations.compare_source_positions(
        Snapshot.from_tables(spark, data_dir).located_records
    )


def colocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sampling points at nearly identical locations so that their records can be combined."""
    return stations.cluster_colocated_stations(station_register(spark, data_dir))


def backfill_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean records with their point's reported or imputed region, and return the region of each point."""
    run = VersionedStore(spark, output or new_temp_path(spark, "regions")).begin()
    with checkpoint_scope(spark), limit_scan_partition_size(spark):
        snapshot = Snapshot.from_tables(spark, data_dir)
        # Use zstd because most of the data is hex-encoded hashes, which the default codec doesn't compress.
        with staged(snapshot.final_records, compression="zstd") as records:
            backfilled = regions.backfill_regions(
                stations.build_station_register(records), snapshot.api
            )
            point_regions = run.replace("point_regions", backfilled)
            run.replace(
                "regional_records", regions.with_regions(records, point_regions)
            )
    run.commit()
    return point_regions


def outfall_river_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sewage-effluent ammonia result with the next one at the nearest river point."""
    return stations.pair_outfall_river_results(
        Snapshot.from_tables(spark, data_dir).located_records
    )


def contaminant_detection_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contaminant's detection rate on a quarter-degree grid."""
    snapshot = Snapshot.from_tables(
        spark, data_dir, workbook="reviewed", mode="contaminants"
    )
    return stations.compute_grid_detection_rates(snapshot.located_records)


def contaminant_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of contaminants that frequently co-occur in a sample, with the prevalence of each."""
    snapshot = Snapshot.from_tables(
        spark, data_dir, workbook="reviewed", mode="contaminants"
    )
    return mixtures.find_contaminant_mixtures(snapshot.records)


def river_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each river point's annual chemical grade, alongside its previous grade."""
    return grades.compute_river_quality_grades(
        Snapshot.from_tables(spark, data_dir).records
    )


def sample_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the main sensing parameters into columns, with one row per sample."""
    return samples.sample_matrix(Snapshot.from_tables(spark, data_dir).records)


def test_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between tests measured in the same sample."""
    return samples.compute_correlations(Snapshot.from_tables(spark, data_dir).records)


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-term trend for each sampling point and test."""
    return series.compute_site_trends(Snapshot.from_tables(spark, data_dir).records)


def network_adjusted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's archive-wide annual level, adjusted for sampling points opening and closing."""
    return indices.network_adjusted_levels(
        Snapshot.from_tables(spark, data_dir).records
    )


def pollutant_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mass load by point, test and year from samples with a gauged flow."""
    return loads.pollutant_loads(Snapshot.from_tables(spark, data_dir).records)


def rolling_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-year mean and maximum for each point and test."""
    return series.compute_rolling_means(Snapshot.from_tables(spark, data_dir).records)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to monthly values for each point, water type and test, filling and flagging short gaps."""
    return series.resample_monthly(Snapshot.from_tables(spark, data_dir).records)


def monitoring_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the continuous monitoring periods for each point and test, and the gaps between them."""
    return series.find_monitoring_periods(Snapshot.from_tables(spark, data_dir).records)


def site_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to each point's baseline, such as unit errors that the fixed thresholds miss."""
    return series.detect_site_anomalies(Snapshot.from_tables(spark, data_dir).records)


def censored_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean concentrations, treating results below the detection limit as left-censored."""
    return censoring.compute_censored_statistics(
        Snapshot.from_tables(spark, data_dir).records
    )


def censored_lognormal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lognormal distribution to each test's concentrations by maximum likelihood, censored at detection limits."""
    return censoring.fit_censored_lognormal(
        Snapshot.from_tables(spark, data_dir).records
    )


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline range for each test and water type by iteratively clipping outliers."""
    return baselines.compute_clipped_baselines(
        Snapshot.from_tables(spark, data_dir).records
    )


def determinand_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group test names and codes that changed over time but refer to the same analyte."""
    return synonyms.find_determinand_synonyms(
        Snapshot.from_tables(spark, data_dir).canonical
    )


def detection_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's typical detection limit by year, to distinguish laboratory method changes from trends."""
    return comparability.compute_detection_limit_history(
        Snapshot.from_tables(spark, data_dir).records
    )


def source_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each test continues across the source cutover with the same name, unit and level."""
    return comparability.source_continuity(
        Snapshot.from_tables(spark, data_dir).records
    )


def mixed_unit_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests that are still reported in multiple units, with the share of the most common unit."""
    return comparability.find_mixed_unit_tests(
        Snapshot.from_tables(spark, data_dir).records
    )


def replicate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement among the repeat analyses and replicate samples of each test."""
    return comparability.compute_replicate_agreement(
        Snapshot.from_tables(spark, data_dir).records
    )


def station_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when and how far each sampling point moved over its full history."""
    return comparability.detect_station_moves(
        Snapshot.from_tables(spark, data_dir).located_records
    )


def approx_test_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each test and unit, as a cheaper alternative to exact quantiles."""
    return sketches.approximate_quantiles(Snapshot.from_tables(spark, data_dir).records)


def approx_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per year and water type, then estimate distinct points and samples at every aggregation level."""
    run = VersionedStore(spark, output or new_temp_path(spark, "sketches")).begin()
    coverage_sketches = run.replace(
        "coverage_sketches",
        sketches.build_coverage_sketches(Snapshot.from_tables(spark, data_dir).records),
    )
    run.commit()
    return sketches.estimate_coverage(coverage_sketches)


def approx_busiest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent point and test combinations (heavy hitters) in the raw archive."""
    tables = SourceTables(spark, data_dir)
    return sketches.find_frequent_series(
        tables.legacy.unionByName(tables.api, allowMissingColumns=True)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of clean records, stratified by test and source, for manual review."""
    return sketches.draw_stratified_sample(
        Snapshot.from_tables(spark, data_dir).records
    )
