"""Tests for pollutant loads, source continuity and yearly indices, using worked examples and a least-squares reference."""

import math
import random
from datetime import datetime

import numpy as np
import pytest

from tests import rows
from tests.comparing import assert_rows_equal
from weirline.analysis.comparability import source_continuity
from weirline.analysis.indices import network_adjusted_levels
from weirline.analysis.loads import pollutant_loads


def test_loads_count_each_gauged_sample_once(spark, either_route):
    flow = {"test_name": "Flow", "unit": "l/s"}
    input_rows = [
        flow | {"result_value": 100.0},
        {"test_name": "Gauged flow", "unit": "M3/S", "result_value": 0.3},
        flow | {"result_value": 0.0},
        flow | {"result_value": 900.0, "qualifier": ">"},
        {"result_value": 2.0, "unit": "MG/L"},
        {"result_value": 4.0, "qualifier": "<"},
        {"result_value": -1.0},
        {"result_value": 50.0, "plausibility_flag": True},
        {"result_value": 50.0, "unit": "ug/l"},
        {"result_value": 50.0, "material": "POND"},
        flow | {"sample_id": "2", "result_value": 600.0},
        {"sample_id": "2", "result_value": 0.0},
        {"sample_id": "ungauged", "result_value": 50.0},
        flow | {"sample_id": None},
        {"sample_id": None},
    ]
    assert_rows_equal(
        pollutant_loads(rows.records(spark, input_rows)),
        [("P1", "Zinc", 2024, 2, 400.0, 0.75, 25.92, 8.64)],
    )


def _make_result_row(year: int, value: float, month: int = 11, **overrides) -> dict:
    return {
        "source_year": year,
        "sampled_at": datetime(year, month, 1),
        "result_value": value,
        **overrides,
    }


def test_continuity_compares_years_closest_to_source_cutover(spark, either_route):
    api_fields = {"source_format": "api"}
    input_rows = [
        _make_result_row(2023, 999.0),
        _make_result_row(2024, 1.0),
        _make_result_row(2024, 4.0),
        _make_result_row(2025, 4.0, **api_fields),
        _make_result_row(2026, 999.0, **api_fields),
        _make_result_row(2020, 1.0, month=2),
        _make_result_row(2026, 8.0, month=2, **api_fields),
        _make_result_row(2025, 999.0, month=2, qualifier="<"),
        _make_result_row(2025, 999.0, month=2, plausibility_flag=True),
        _make_result_row(2025, 0.0, month=2),
        _make_result_row(2024, 5.0, point_code=None),
        _make_result_row(2025, 7.0, point_code=None, **api_fields),
        _make_result_row(2025, 7.0, material="POND", **api_fields),
        _make_result_row(2025, 7.0, unit="MG/L", **api_fields),
        *(
            _make_result_row(2024, 1.0, unit=None, point_code=f"P{n}")
            for n in range(1, 32)
        ),
        *(
            _make_result_row(
                2025, float(n), unit=None, point_code=f"P{n}", **api_fields
            )
            for n in range(1, 32)
        ),
    ]
    assert_rows_equal(
        source_continuity(rows.records(spark, input_rows)),
        [
            ("Zinc", "mg/l", 8, 5, 2, 4.0),
            ("Zinc", "MG/L", 0, 1, 0, None),
            ("Zinc", None, 31, 31, 31, 16.0),
        ],
    )


def test_new_polluted_point_affects_only_raw_index(spark):
    input_rows = [
        _make_result_row(2000, 4.0),
        _make_result_row(2001, 1.0),
        _make_result_row(2001, 4.0, qualifier="<"),
        _make_result_row(2002, 1.0),
        *(
            _make_result_row(year, value, point_code="dirty")
            for year, value in ((2001, 200.0), (2002, 100.0), (2003, 50.0))
        ),
        _make_result_row(2010, 60.0, point_code="apart"),
        _make_result_row(2011, 80.0, point_code="apart"),
        _make_result_row(2004, 0.0),
        _make_result_row(2005, 1.0, plausibility_flag=True),
        _make_result_row(2006, 1.0, point_code=None),
        _make_result_row(2007, 1.0, unit=None),
        _make_result_row(2008, 3.0, material="POND"),
    ]
    assert_rows_equal(
        network_adjusted_levels(rows.records(spark, input_rows)).drop(
            "material", "test_name", "unit"
        ),
        [
            (2000, 1, 2001, 0.2, 2.0),
            (2001, 2, 2001, 1.0, 1.0),
            (2002, 2, 2001, 0.5, 0.5),
            (2003, 1, 2001, 2.5, 0.25),
            (2010, 1, 2001, 3.0, None),
            (2011, 1, 2001, 4.0, None),
            (2008, 1, 2008, 1.0, 1.0),
        ],
    )


def test_year_effects_match_full_regression(spark):
    rng = random.Random(3)
    years = range(2000, 2020)
    points = range(60)
    input_rows, expected = [], []
    for analyte in ("Zinc", "Lead", "Iron"):
        point_years = [
            (point, year)
            for point in points
            for year in rng.sample(years, rng.randint(1, 8))
        ]
        log_levels = [rng.gauss(point / 9 + year % 7, 1) for point, year in point_years]
        input_rows += [
            _make_result_row(
                year, math.exp(log_level), point_code=f"P{point}", test_name=analyte
            )
            for (point, year), log_level in zip(point_years, log_levels)
        ]
        design_matrix = np.array(
            [
                [column in point_year for column in (*years, *points)]
                for point_year in point_years
            ],
            float,
        )
        effects = np.linalg.lstsq(design_matrix, log_levels)[0]
        base_idx = design_matrix[:, : len(years)].sum(axis=0).argmax()
        expected += [
            (analyte, year, years[base_idx], math.exp(effect - effects[base_idx]))
            for year, effect in zip(years, effects)
        ]
    fitted_df = network_adjusted_levels(rows.records(spark, input_rows))
    assert_rows_equal(
        fitted_df.select("test_name", "source_year", "base_year", "adjusted_index"),
        expected,
    )


@pytest.mark.parametrize(
    "analysis", [pollutant_loads, source_continuity, network_adjusted_levels]
)
def test_empty_input_returns_no_rows(spark, analysis):
    assert_rows_equal(analysis(rows.records(spark, [])), [])
