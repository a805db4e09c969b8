"""Test the analyses against brute-force reference implementations on data with ties, nulls and skew."""

import math
import random
from datetime import date, datetime, timedelta
from statistics import NormalDist

import numpy as np
import pytest

from tests import rows
from tests.comparing import assert_rows_equal, create_duckdb_views
from weirline.analysis import baselines, censoring, samples, series, stations
from weirline.functions.geo import EARTH_RADIUS_M
from weirline.queries import analyses
from weirline.queries.sql import SqlRegistry

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def test_kaplan_meier_mean(spark, either_route):
    rng = random.Random(1)
    results = [
        (float(rng.randint(1, 40)), rng.choice([None, None, "=", "<", "<="]))
        for _ in range(300)
    ]
    detected = [value for value, qualifier in results if qualifier in (None, "=")]
    mean, remaining_mass = 0.0, 1.0
    for value in sorted(set(detected), reverse=True):
        hazard = detected.count(value) / sum(other <= value for other, _ in results)
        mass = remaining_mass * (1 if value == min(detected) else hazard)
        mean = mean + value * mass
        remaining_mass = remaining_mass - mass

    records = [
        {"result_value": value, "qualifier": qualifier} for value, qualifier in results
    ]
    records += [
        {"qualifier": ">"},
        {"result_value": 0.0},
        {"unit": None},
        {"test_name": "Never", "qualifier": "<"},
    ]
    upper_mean = sum(value for value, _ in results) / 300
    assert_rows_equal(
        censoring.compute_censored_statistics(rows.records(spark, records)).drop(
            "unit"
        ),
        [
            (
                "Zinc",
                len(detected),
                300 - len(detected),
                sum(detected) / 300,
                upper_mean,
                mean,
            ),
            ("Never", 0, 1, 0.0, 1.0, None),
        ],
    )


def _log_likelihood(results, mu, sigma) -> float:
    def compute_term(value, qualifier):
        z = (math.log(value) - mu) / sigma
        if qualifier is None:
            return -z * z / 2 - math.log(sigma)
        return math.log(math.erfc((z if qualifier == ">" else -z) / math.sqrt(2)) / 2)

    return sum(compute_term(*result) for result in results)


def test_censored_fit_maximises_likelihood(spark, either_route):
    true_values = [
        math.exp(NormalDist(-7, 1.5).inv_cdf((n + 0.5) / 400)) for n in range(400)
    ]
    limits = [round(random.Random(n).uniform(5e-4, 2e-3), 5) for n in range(400)]
    measures = {
        "Typical": [
            (lod, "<") if v < lod else (0.02, ">") if v > 0.02 else (v, None)
            for v, lod in zip(true_values, limits)
        ],
        "Far bounds": [(100 + n / 100, None) for n in range(20)] + [(1e-6, "<")] * 50,
        "Constant": [(1.0, None)] * 30 + [(1.0, "<")],
        "Uncensored": [(value, None) for value in true_values],
        "Too few": [(value, None) for value in true_values[:19]] + [(1.0, "<")],
    }
    records = [
        {"test_name": k, "result_value": v, "qualifier": q}
        for k, pairs in measures.items()
        for v, q in pairs
    ]
    fits = {
        row.test_name: row
        for row in censoring.fit_censored_lognormal(
            rows.records(spark, records)
        ).collect()
    }
    assert set(fits) == {"Typical", "Far bounds"}
    assert (
        math.log(fits["Typical"].geometric_mean),
        fits["Typical"].log_sigma,
    ) == pytest.approx((-7, 1.5), abs=0.1)
    for name, fit in fits.items():
        assert fit.exact_rows + fit.censored_rows == len(measures[name])
        mu = math.log(fit.geometric_mean)
        sigma = fit.log_sigma
        step = 1e-5 * fit.log_sigma
        perturbed = [
            (mu + step, sigma),
            (mu - step, sigma),
            (mu, sigma + step),
            (mu, sigma - step),
        ]
        assert _log_likelihood(measures[name], mu, sigma) > max(
            _log_likelihood(measures[name], *p) for p in perturbed
        )


def test_unconverged_fit_has_null_estimates(spark, monkeypatch):
    monkeypatch.setattr(censoring, "_MAX_STEPS", 0)
    uncensored_rows = [{"result_value": value} for value in (1.0, 4.0) * 10]
    # An uninformative bound leaves the initial estimates unchanged, so that fit converges immediately.
    limits = {"Slow": 0.1, "Settled": 1e30}
    records = [
        row | {"test_name": name}
        for name, limit in limits.items()
        for row in [*uncensored_rows, {"result_value": limit, "qualifier": "<"}]
    ]
    expected = [
        ("Slow", "mg/l", 20, 1, None, None),
        ("Settled", "mg/l", 20, 1, 2.0, math.log(2)),
    ]
    assert_rows_equal(
        censoring.fit_censored_lognormal(rows.records(spark, records)), expected
    )


def test_sigma_clipped_baselines(spark, either_route):
    rng = random.Random(2)
    measures = {
        "Slips": [rng.lognormvariate(0, 0.3) for _ in range(200)]
        + [1000.0, 30.0, 0.001],
        "Endless": [1.0] * 30 + [math.exp(3.0**n / 1e4) for n in range(14)],
        "Constant": [0.007] * 25,
    }
    expected = []
    for name, values in measures.items():
        inliers, iterations = np.log(values), 0
        while (
            iterations < 10
            and (
                is_outlier := abs(inliers - inliers.mean())
                > 3 * inliers.std(ddof=1) + 1e-9
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        baseline_and_bounds = np.exp(
            inliers.mean() + inliers.std(ddof=1) * np.array([0, -3, 3])
        )
        expected.append(
            (name, len(values), len(inliers), iterations, *baseline_and_bounds)
        )
    assert [row[3] for row in expected[1:]] == [10, 0]
    records = [
        {"test_name": name, "result_value": v}
        for name, values in measures.items()
        for v in values
    ] + [{}] * 19
    assert_rows_equal(
        baselines.compute_clipped_baselines(rows.records(spark, records)).drop(
            "material", "unit"
        ),
        expected,
    )


def test_anomalies_are_scored_per_series(spark, either_route):
    values = [1 + n / 50 for n in range(40)] + [1400.0]
    records = [{"result_value": value} for value in values]
    records += [
        {"point_code": "flat", "result_value": value} for value in [5.0] * 20 + [9e9]
    ]
    log_values = np.log(values)
    score = (log_values[-1] - np.median(log_values)) / (
        1.4826 * np.median(abs(log_values - np.median(log_values)))
    )
    anomalies = series.detect_site_anomalies(rows.records(spark, records)).select(
        "result_value", "usual_value", "robust_score"
    )
    assert_rows_equal(anomalies, [(1400.0, np.median(values), score)])


def test_trends_use_yearly_medians_and_ignore_floating_point_error(spark, either_route):
    yearly_values = {
        2001: [0.3] * 20 + [99.0],
        2002: [0.1 + 0.2],
        2004: [1.0, 2.0],
        2005: [0.9],
        2010: [2.1],
    }
    records = [
        {"source_year": year, "result_value": v}
        for year, values in yearly_values.items()
        for v in values
    ]
    slopes = [
        0,
        1.2 / 3,
        0.6 / 4,
        1.8 / 9,
        1.2 / 2,
        0.6 / 3,
        1.8 / 8,
        -0.6,
        0.6 / 6,
        1.2 / 5,
    ]
    trends = series.compute_site_trends(rows.records(spark, records))
    assert_rows_equal(
        trends, [("P1", "Zinc", "mg/l", 5, 2001, 2010, 7, np.median(slopes))]
    )


def test_rolling_window_and_monitoring_gap_use_365_days(spark):
    start = datetime(2023, 1, 1, 23)
    df = rows.records(
        spark,
        (
            {"sampled_at": start + timedelta(days)}
            for days in (0, 0, 364, 365, 730, 1096)
        ),
    )
    assert [
        row.row_count
        for row in series.compute_rolling_means(df).orderBy("sample_day").collect()
    ] == [2, 3, 2, 1, 1]
    assert_rows_equal(
        series.find_monitoring_periods(df).drop("point_code", "test_name"),
        [
            (date(2023, 1, 1), date(2024, 12, 31), 4, 5, None),
            (date(2026, 1, 1), date(2026, 1, 1), 1, 1, 366),
        ],
    )


def test_correlations_over_shared_samples(spark, either_route):
    rng = random.Random(3)
    a = [rng.lognormvariate(0, 1) for _ in range(80)]
    b = [value * rng.lognormvariate(9, 0.5) for value in a[:50]]
    measures = {"A": a, "B": b, "Constant": [2.0] * 40, "Rare": a[:29]}
    records = [
        {"test_name": name, "sample_id": str(sample_id), "result_value": value}
        for name, values in measures.items()
        for sample_id, value in enumerate(values)
    ]
    assert_rows_equal(
        samples.compute_correlations(rows.records(spark, records + records[:5])).drop(
            "unit_a", "unit_b"
        ),
        [
            ("A", "B", 50, np.corrcoef(np.log(a[:50]), np.log(b))[0, 1]),
            ("A", "Constant", 40, None),
            ("B", "Constant", 40, None),
        ],
    )


def _haversine(point_a, point_b) -> float:
    (phi1, lam1), (phi2, lam2) = map(math.radians, point_a), map(math.radians, point_b)
    hav = (
        math.sin((phi2 - phi1) / 2) ** 2
        + math.cos(phi1) * math.cos(phi2) * math.sin((lam2 - lam1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(hav))


def test_colocation_is_transitive_across_dense_clusters(spark):
    rng = random.Random(4)

    def make_cluster(size, north_m, spread_m):
        offsets = (
            (north_m + rng.uniform(0, spread_m), rng.uniform(0, spread_m))
            for _ in range(size)
        )
        return [(52 + y * DEGREES_PER_METRE, x * DEGREES_PER_METRE) for y, x in offsets]

    points = (
        make_cluster(150, 0, 10)
        + make_cluster(150, 109.5, 10)
        + make_cluster(100, 220, 10)
        + make_cluster(150, 500, 1800)
    )
    points += [(10.0, 179.9999), (10.0, -179.9999), (90.0, 0.0), (90.0, 77.0)] + [
        (50.0, 1.0)
    ] * 60
    codes = [f"P{n:04}" for n in range(len(points))]
    label_by_code = dict(zip(codes, codes))
    for n, point in enumerate(points):
        connected = {
            label_by_code[codes[m]]
            for m in range(n + 1)
            if _haversine(point, points[m]) <= 100
        }
        label_by_code = {
            code: min(connected) if label in connected else label
            for code, label in label_by_code.items()
        }
    labels = list(label_by_code.values())
    expected = [
        (code, label, labels.count(label), 2 * labels.count(label))
        for code, label in label_by_code.items()
    ]

    records = [(code, *point, 2) for code, point in zip(codes, points)] + [
        ("X", None, None, 1),
        ("Y", None, None, 1),
    ]
    points_df = rows.table(
        spark,
        "point_code string, latitude double, longitude double, row_count bigint",
        records,
    )
    assert_rows_equal(
        stations.cluster_colocated_stations(points_df),
        [*expected, ("X", "X", 1, 1), ("Y", "Y", 1, 1)],
    )


def test_effluent_is_paired_with_next_reading_at_nearest_river_point(
    spark, either_route
):
    def make_ammonia_row(point_code, north_m, days, value, material=rows.RIVER):
        return {
            "point_code": point_code,
            "latitude": 52 + north_m * DEGREES_PER_METRE,
            "longitude": 0.0,
            "material": material,
            "test_name": "Ammoniacal Nitrogen as N",
            "sampled_at": datetime(2024, 3, 1) + timedelta(days),
            "result_value": float(value),
        }

    river_rows = [
        make_ammonia_row("near", 500, days, value)
        for days, value in [(0, 1), (0, 2), (40, 3)]
    ]
    river_rows += [make_ammonia_row("near", 500, days, 9) for days in range(200, 230)]
    effluent_rows = [
        make_ammonia_row("works", 0, days, days, stations.EFFLUENT)
        for days in (0, 9.5, 10, 41)
    ]
    distant_rows = [
        make_ammonia_row("far", 900, 42, 7),
        make_ammonia_row("remote", 9000, 0, -1, stations.EFFLUENT),
    ]
    pairs = stations.pair_outfall_river_results(
        rows.records(spark, river_rows + effluent_rows + distant_rows)
    )
    assert_rows_equal(
        pairs.select("effluent_value", "river_point", "river_value"),
        [
            (0.0, "near", 1.0),
            (9.5, "near", None),
            (10.0, "near", 3.0),
            (41.0, "near", None),
            (-1.0, None, None),
        ],
    )


@pytest.fixture(scope="module")
def final_records(medium_dir) -> list[dict]:
    return (
        create_duckdb_views(medium_dir)
        .sql(SqlRegistry()["final_records"])
        .to_arrow_table()
        .to_pylist()
    )
