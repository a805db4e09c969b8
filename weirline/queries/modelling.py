"""Model training and scoring queries. Models that score samples are trained only on data before the source cutover."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.config import CUTOVER
from weirline.functions.parsing import timestamp_ntz_literal
from weirline.models import category_suggestions, material, regression, site_clusters
from weirline.plans.publication import row_to_json_dict
from weirline.plans.snapshot import Snapshot
from weirline.queries.analyses import sample_matrix
from weirline.scaling.execution import new_temp_path, materialise
from weirline.sources.store import VersionedStore
from weirline.sources.tables import SourceTables

logger = logging.getLogger(__name__)


def _split_train_and_scoring(
    spark: SparkSession, data_dir: str, condition: Column
) -> tuple[DataFrame, DataFrame]:
    samples = materialise(sample_matrix(spark, data_dir).filter(condition))
    is_training = F.col("sampled_at") < timestamp_ntz_literal(CUTOVER)
    return samples.filter(is_training), samples.filter(~is_training)


def conductivity_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress conductivity on chloride and calcium, save the model, and cross-check post-cutover probe readings."""
    train_df, scoring_df = _split_train_and_scoring(
        spark, data_dir, regression.has_ions_and_conductivity()
    )
    run = VersionedStore(spark, output or new_temp_path(spark, "model")).begin()
    model = run.replace("conductivity_model", regression.fit_conductivity(train_df))
    run.commit()
    return regression.predict_conductivity(scoring_df, model)


def classify_material(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a water type classifier on chemistry, save it with its accuracy, and classify post-cutover samples."""
    train_df, scoring_df = _split_train_and_scoring(
        spark, data_dir, material.has_nutrients_and_chloride()
    )
    run = VersionedStore(spark, output or new_temp_path(spark, "model")).begin()
    model = run.replace("material_model", material.fit_materials(train_df))
    predictions = materialise(material.predict_materials(scoring_df, model))
    run.info["material_model"] = row_to_json_dict(
        material.compute_accuracy(predictions).first()
    )
    run.commit()
    logger.info("material model: %s", run.info["material_model"])
    return predictions


def cluster_site_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sampling points into five clusters by conductivity, ammonia and nitrate."""
    return site_clusters.cluster_sites(
        site_clusters.build_site_profiles(sample_matrix(spark, data_dir))
    )


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for analytes in later downloads that are missing from the reviewed workbook."""
    tables = SourceTables(spark, data_dir)
    return category_suggestions.suggest_categories(
        tables.workbook("reviewed"), tables.refresh
    )


def seasonal_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sampling point's annual water temperature cycle, a more precise baseline than the fixed limits."""
    return regression.fit_seasonal_temperature(
        Snapshot.from_tables(spark, data_dir).records
    )
