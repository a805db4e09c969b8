import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests import rows
from tests.comparing import assert_rows_equal, create_duckdb_views
from weirline.models import category_suggestions, material, regression, site_clusters
from weirline.queries import modelling
from weirline.queries.sql import SqlRegistry

MATRIX = (
    "point_code string, sample_id string, sampled_at timestamp_ntz, material string, ph double, temperature double, "
    "conductivity double, oxygen double, ammonia double, nitrate double, chloride double, calcium double"
)


@pytest.fixture(scope="module")
def matrix(medium_dir):
    return create_duckdb_views(medium_dir).sql(SqlRegistry()["sample_matrix"]).df()


def test_seasonal_temperature_fit_matches_least_squares(spark):
    rng = random.Random(1)
    timestamps = [
        datetime(2020, 1, 1) + timedelta(rng.randrange(1500)) for _ in range(60)
    ]
    angles = np.array(
        [2 * math.pi * ts.timetuple().tm_yday / 365.25 for ts in timestamps]
    )
    values = 11 - 6 * np.cos(angles - 0.4) + [rng.gauss(0, 1) for _ in timestamps]
    design_matrix = np.column_stack([np.ones(60), np.sin(angles), np.cos(angles)])
    (intercept, sin_coef, cos_coef), (rss,), *_ = np.linalg.lstsq(design_matrix, values)
    july_level = (
        intercept
        + sin_coef * math.sin(2 * math.pi * 196 / 365.25)
        + cos_coef * math.cos(2 * math.pi * 196 / 365.25)
    )

    temperature = {"test_name": "Temperature of Water", "unit": "Cel"}
    input_rows = [
        temperature | {"sampled_at": ts, "result_value": value}
        for ts, value in zip(timestamps, values)
    ]
    input_rows += [
        temperature | {"plausibility_flag": True},
        temperature | {"qualifier": "<"},
    ]
    input_rows += [temperature | {"point_code": "one day only"}] * 20
    fitted_df = regression.fit_seasonal_temperature(rows.records(spark, input_rows))
    assert_rows_equal(
        fitted_df,
        [
            (
                "P1",
                60,
                intercept,
                math.hypot(sin_coef, cos_coef),
                july_level,
                math.sqrt(rss / 60),
            )
        ],
    )


def test_july_temperature_exceeds_annual_mean_at_most_points(spark, medium_dir):
    points = modelling.seasonal_temperature_model(spark, medium_dir).collect()
    assert (
        sum(point.july_level > point.mean_level for point in points)
        > 0.9 * len(points)
        > 0
    )


@pytest.mark.parametrize("chlorides", [[], [1.0, 2.0, 3.0], [5.0] * 9, [2.0, 7.0] * 5])
def test_underdetermined_fit_returns_no_predictions(spark, chlorides):
    input_rows = [
        {"chloride": value, "calcium": n + 1.0, "conductivity": 9.0}
        for n, value in enumerate(chlorides)
    ]
    samples_df = rows.table(spark, MATRIX, input_rows)
    assert regression.predict_conductivity(
        samples_df, regression.fit_conductivity(samples_df)
    ).isEmpty()


def test_material_classifier_requires_training_samples(spark):
    sample_df = rows.table(
        spark,
        MATRIX,
        [{"material": "SEA WATER", "ammonia": 1.0, "nitrate": 1.0, "chloride": 1.0}],
    )
    assert material.predict_materials(
        sample_df, material.fit_materials(sample_df.limit(0))
    ).isEmpty()
    assert material.predict_materials(
        sample_df, material.fit_materials(sample_df)
    ).first()[-2:] == ("SEA WATER", 1.0)


def test_site_clusters_are_compact_and_deterministic(spark, medium_dir):
    clustered_df = modelling.cluster_site_chemistry(spark, medium_dir)
    points = clustered_df.collect()
    profiles = np.array([point[1:4] for point in points])
    labels = np.array([point.cluster_id for point in points])
    scaled = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)
    distances = np.stack(
        [
            np.linalg.norm(scaled - scaled[labels == k].mean(axis=0), axis=1)
            for k in range(5)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [point.centre_distance for point in points] == pytest.approx(
        assigned_distances
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (assigned_distances**2).sum() <= 0.35 * (scaled**2).sum()
    assert_rows_equal(
        site_clusters.cluster_sites(
            clustered_df.select(clustered_df.columns[:4]).repartition(7)
        ),
        points,
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, distinct):
    schema = "point_code string, log_conductivity double, log_ammonia double, log_nitrate double"
    input_rows = [
        (f"{profile}-{n}", 10.0**profile, 1.0, 0.0)
        for profile in range(distinct)
        for n in range(1 + 40 * (profile == 0))
    ]
    clusters = site_clusters.cluster_sites(
        rows.table(spark, schema, input_rows)
    ).collect()
    assert len({(row.log_conductivity, row.cluster_id) for row in clusters}) == distinct
    assert {row.cluster_id for row in clusters} == set(range(distinct))


def test_category_suggestions_meet_holdout_accuracy_threshold(spark, medium_dir):
    suggestions = modelling.suggest_categories(spark, medium_dir).collect()
    held_out = [row for row in suggestions if row.origin == "held_out"]
    assert len(suggestions) > len(held_out) >= 100
    assert (
        np.mean([row.suggested_category == row.reviewed_category for row in held_out])
        >= 0.75
    )


def test_category_suggestions_require_training_data(spark):
    observed_df = rows.table(
        spark, "test_name string", [("X",), (" x",), ("",), (None,)]
    )
    assert category_suggestions.suggest_categories(
        rows.workbook(spark), observed_df
    ).isEmpty()
    workbook_df = rows.workbook(spark, *((f"metal {n}", "metals") for n in range(9)))
    suggestions_df = category_suggestions.suggest_categories(
        workbook_df, observed_df
    ).filter("origin = 'new'")
    assert_rows_equal(suggestions_df, [("x", "new", None, "metals", 1.0)])
