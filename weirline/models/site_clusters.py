"""Cluster sampling points by water chemistry."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.building import all_not_null, total
from weirline.scaling.execution import run_in_parallel, materialise

PROFILE_FEATURES = {
    "log_conductivity": "conductivity",
    "log_ammonia": "ammonia",
    "log_nitrate": "nitrate",
}

_PROFILES_PER_TASK = 200_000


def build_site_profiles(samples: DataFrame) -> DataFrame:
    """Compute mean log conductivity, ammonia and nitrate for each sampling point that has all three."""
    means_df = samples.groupBy("point_code").agg(
        *(F.avg(F.log(source)).alias(name) for name, source in PROFILE_FEATURES.items())
    )
    return means_df.filter(all_not_null(*PROFILE_FEATURES))


def _standardise_profiles(profiles: DataFrame) -> tuple[DataFrame, int]:
    """Add `scaled`, the features standardised to zero mean and unit variance. Also return the number of points."""
    moment_exprs = (
        F.struct(F.avg(name), F.stddev_pop(name)) for name in PROFILE_FEATURES
    )
    num_points, *moments = profiles.agg(F.count("*"), *moment_exprs).first()
    z_scores = [
        (F.col(name) - mean) / stddev if (stddev or 0) > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_FEATURES, moments)
    ]
    return profiles.withColumn("scaled", F.array(*z_scores)), num_points


def _fit_kmeans(
    training: DataFrame, clusters: int, seed: int
) -> tuple[tuple, KMeansModel]:
    """Fit k-means with one seed and return `(sort_key, model)`, where better fits sort first."""
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(k=clusters, seed=seed, solver="row", maxIter=100, tol=1e-3)
    model = kmeans.setWeightCol("count").setPredictionCol("cluster_id").fit(training)
    num_empty_clusters = clusters - sum(size > 0 for size in model.summary.clusterSizes)
    return (num_empty_clusters, round(model.summary.trainingCost, 6), seed), model


def cluster_sites(
    profiles: DataFrame, clusters: int = 5, num_runs: int = 4
) -> DataFrame:
    """Cluster sampling points with k-means on their standardised profiles, keeping the best of several seeded runs.

    Profiles are rounded and put in a deterministic order first, so that the clusters are reproducible.
    """
    scaled_df, num_points = _standardise_profiles(materialise(profiles))
    if not num_points:
        return profiles.limit(0).withColumns(
            {"cluster_id": F.lit(0), "centre_distance": F.lit(0.0)}
        )
    rounded_df = scaled_df.withColumn(
        "rounded", F.transform("scaled", lambda value: F.round(value, 9))
    )
    features = array_to_vector(F.col("rounded")).alias("features")
    distinct_df = (
        rounded_df.groupBy("rounded")
        .count()
        .repartition(num_points // _PROFILES_PER_TASK + 1, "rounded")
    )
    training_df = materialise(
        distinct_df.sortWithinPartitions("rounded").select(features, "count")
    )

    runs = run_in_parallel(
        profiles.sparkSession,
        *(
            partial(_fit_kmeans, training_df, clusters, seed)
            for seed in range(num_runs)
        ),
    )
    clustered_df = min(runs)[1].transform(rounded_df.select("*", features))
    feature_columns = [F.col("scaled")[index] for index in range(len(PROFILE_FEATURES))]
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        F.array(*map(F.avg, feature_columns)).alias("centre")
    )
    distance = F.sqrt(
        total(
            (feature - F.col("centre")[index]) ** 2
            for index, feature in enumerate(feature_columns)
        )
    )
    # Safe to broadcast: there are at most `clusters` centroids.
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").select(
        *profiles.columns, "cluster_id", distance.alias("centre_distance")
    )
