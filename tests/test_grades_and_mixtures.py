"""Test river grades, contaminant mixtures and monthly resampling on inputs small enough to verify by hand."""

import random
from datetime import date, datetime
from itertools import combinations

from tests import rows
from tests.comparing import assert_rows_equal
from weirline.analysis.grades import compute_river_quality_grades
from weirline.analysis.mixtures import find_contaminant_mixtures
from weirline.analysis.series import resample_monthly

MEASURES = (
    ("Ammoniacal Nitrogen as N", "MG/L"),
    ("BOD : 5 Day ATU", "mg/l"),
    ("Oxygen, Dissolved, % Saturation", "%"),
)


def test_grade_uses_worst_measure_over_three_year_window(spark, either_route):
    def make_records(year: int, *measure_values: list[float]) -> list[dict]:
        return [
            {
                "source_year": year,
                "test_name": name,
                "unit": unit,
                "result_value": float(value),
            }
            for (name, unit), values in zip(MEASURES, measure_values)
            for value in values
        ]

    records = make_records(2010, [0.25] * 4, [1] * 4, range(79, 100)) + make_records(
        2012, [], [7]
    )
    records += make_records(2013, [0.1]) + make_records(
        2020, [10] * 4, [1] * 4, [90] * 4
    )
    records += [
        record | {"material": "GROUNDWATER"} for record in make_records(2011, [50])
    ]
    expected = [
        ("P1", 2010, 4, 4, 21, 0.25, 1.0, 81.0, "A", None),
        ("P1", 2012, 4, 5, 21, 0.25, 4.6, 81.0, "C", "A"),
        ("P1", 2013, 1, 1, 0, None, None, None, None, "C"),
        ("P1", 2020, 4, 4, 4, 10.0, 1.0, 90.0, "F", "C"),
    ]
    assert_rows_equal(
        compute_river_quality_grades(rows.records(spark, records)), expected
    )


def test_mixtures_match_brute_force_enumeration(spark, either_route):
    rng, names = random.Random(4), "abcdefg"
    samples = [
        {name: rng.random() < 0.7 for name in names if rng.random() < 0.7}
        for _ in range(150)
    ]
    expected = []
    for itemset in (
        itemset for size in range(2, 8) for itemset in combinations(names, size)
    ):
        detected = [
            index
            for index, sample in enumerate(samples)
            if all(map(sample.get, itemset))
        ]
        measured_count = sum(set(itemset) <= set(sample) for sample in samples)
        if len(detected) >= 150 / 20:
            expected.append(
                (
                    "\t".join(itemset),
                    len(itemset),
                    len(detected),
                    len({n % 9 for n in detected}),
                    measured_count,
                )
            )
    records = [
        {
            "point_code": f"P{n % 9}",
            "sample_id": str(n),
            "test_name": name_variant,
            "qualifier": qualifier,
        }
        for n, sample in enumerate(samples)
        for name, is_detected in sample.items()
        for name_variant, qualifier in (
            (name.upper(), None if is_detected else "<="),
            (name, "<"),
        )
    ]
    assert max(row[1] for row in expected) >= 4
    assert_rows_equal(
        find_contaminant_mixtures(
            rows.records(spark, [*records, {"sample_id": None}]), one_in=20
        ),
        expected,
    )


def test_returns_no_mixtures_for_too_few_samples(spark):
    for records in ([], [{"test_name": "a"}, {"test_name": "b"}]):
        assert find_contaminant_mixtures(rows.records(spark, records)).collect() == []


def test_interpolates_gaps_of_up_to_two_months(spark):
    results = [
        (2023, 11, 2.0),
        (2023, 11, 4.0),
        (2024, 2, 9.0),
        (2024, 6, 0.3),
        (2024, 8, -0.1 - 0.2),
    ]
    records = [
        {"sampled_at": datetime(year, month, 28), "result_value": value}
        for year, month, value in results
    ]
    records += [
        {"sampled_at": datetime(2024, 4, 1)} | invalid
        for invalid in ({"plausibility_flag": True}, {"unit": None})
    ]
    expected = [
        (date(2023, 11, 1), 2, 3.0, False),
        (date(2023, 12, 1), 0, 5.0, True),
        (date(2024, 1, 1), 0, 7.0, True),
        (date(2024, 2, 1), 1, 9.0, False),
        (date(2024, 6, 1), 1, 0.3, False),
        (date(2024, 7, 1), 0, 0.0, True),
        (date(2024, 8, 1), 1, -0.3, False),
    ]
    monthly_df = resample_monthly(rows.records(spark, records))
    assert_rows_equal(monthly_df.select(monthly_df.columns[4:]), expected, slack=0)
