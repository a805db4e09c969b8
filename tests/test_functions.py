import sys
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import rows
from weirline.functions import keys, limits, parsing, text
from weirline.operators import v1
from weirline.operators.records import with_wgs84_coordinates, standardise


def check(spark, column_fn, cases: dict) -> None:
    """Apply a function to a string column and assert that the results match {input: expected}."""
    input_df = rows.table(spark, "input string", ((value,) for value in cases))
    assert dict(input_df.select("input", column_fn(F.col("input"))).collect()) == cases


def test_strips_all_leading_and_trailing_whitespace(spark):
    cases = {f"{space}a b{space}": "a b" for space in text.WHITE_SPACE}
    check(
        spark,
        text.stripped,
        cases | {None: None, "": "", " \t": "", "~é": "~é", "à\xa0": "à", "x\n": "x"},
    )


def test_case_folding_matches_unicode_for_all_cased_characters(spark):
    cased_chars = (
        c
        for c in map(chr, range(sys.maxunicode))
        if len({c, c.casefold(), c.upper(), c.lower()}) > 1
    )
    unicode_3_2_chars = [
        c for c in cased_chars if unicodedata.ucd_3_2_0.category(c) != "Cn"
    ]
    check(
        spark,
        text.case_folded,
        {word: word.casefold() for word in [*unicode_3_2_chars, "ΟΔΟΣ", "STRAẞE", "ꭰ"]},
    )


def test_name_key_ignores_case_and_spacing(spark):
    cases = {
        "pH": "ph",
        " Ion \t Sum\xa0": "ion sum",
        "A  B": "a b",
        "Maß": "mass",
        "µ-x": "μ-x",
        " ": "",
        None: None,
    }
    check(spark, text.name_key, cases)


def test_nfc_normalisation(spark):
    check(
        spark,
        text.composed,
        {"CÔTE": "CÔTE", "CÔTE": "CÔTE", "ﬁ": "ﬁ", "plain": "plain", None: None},
    )


def test_code_normalisation_removes_only_padding(spark):
    cases = {
        "0061": "61",
        "61.0": "61",
        "0061.0": "61",
        "000": "0",
        "0.0": "0",
        "061.00": "061.00",
        "0A1": "0A1",
    }
    check(
        spark,
        text.normalised_code,
        cases | {"0A1.0": "0A1", "01.0.0": "01.0", ".0": "", "": "", None: None},
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"7": 7.0, "+.5": 0.5, "-3.": -3.0, "1.2E-3": 0.0012}
    invalid = [
        "NaN",
        "inf",
        "1d",
        "1f",
        "0x1p3",
        "1,200",
        "1e999",
        "1e",
        ".",
        "",
        "٣",
        "1 2",
        "\x011",
        "--1",
        None,
    ]
    check(spark, parsing.parse_number, valid | dict.fromkeys(invalid))


def test_parse_time_tries_iso_then_month_first_then_day_first(spark):
    valid = {
        "2024-03-05": datetime(2024, 3, 5),
        "2024-03-05 10:15": datetime(2024, 3, 5, 10, 15),
        "2024-03-31T01:30:00.25": datetime(2024, 3, 31, 1, 30, 0, 250_000),
        "03/05/2024": datetime(2024, 3, 5),
        "13/05/2024 08:00:01": datetime(2024, 5, 13, 8, 0, 1),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-3-5",
        "2024-03-05T24:00",
        "2024-03-05T10",
        "2024-03-05T10:15:00Z",
        "2024-03-05T10:15:0Z",
        "2024-03-05T10:15:60",
        "13/13/2024",
        "now",
        "",
        None,
    ]
    check(spark, parsing.parse_time, valid | dict.fromkeys(invalid))


def test_extracts_single_leading_qualifier(spark):
    check(
        spark,
        parsing.leading_qualifier,
        {"<3": "<", ">= 10": ">=", "<LOD": "<", "=5": None, "7": None},
    )
    check(
        spark,
        parsing.without_qualifier,
        {"<3": "3", ">=\xa010": "10", "<<3": "<3", "=5": "=5"},
    )


def test_maps_dates_to_seasons(spark):
    cases = {
        "2024-12-01": "Winter",
        "2024-02-29": "Winter",
        "2024-03-01": "Spring",
        "2024-08-31": "Summer",
    }
    check(
        spark,
        lambda col: parsing.season(parsing.parse_time(col)),
        cases | {"2024-11-30": "Autumn", None: None},
    )


def test_extract_sample_id(spark):
    check(
        spark,
        lambda col: keys.sample_id(col, "legacy"),
        {"m/SP-8-1001-0061": "1001", "a-1-b/c": None, "abc": None},
    )
    check(
        spark,
        lambda col: keys.sample_id(col, "api"),
        {"p/sample/2001/observation/6450": "2001", "abc": None},
    )


def _collect_conversions(spark, convert, units) -> dict:
    schema = "source string, unit string, result_value double, test_name string, conversion_code string"
    converted_df = convert(
        rows.table(spark, schema, ((unit, unit, 9.0, "x", "NONE") for unit in units))
    )
    return {row.source: (row.result_value, row.unit) for row in converted_df.collect()}


def test_unit_conversion_uses_only_exact_factors_and_is_idempotent(spark):
    expected = {
        "µg/l": (9 * 1e-3, "mg/l"),
        "μg/L": (9 * 1e-3, "mg/l"),
        "mS/cm": (9000, "uS/cm"),
        "US/CM": (9, "uS/cm"),
        "NO/10UL": (90_000, "no/100ml"),
        "ppm": (9, "ppm"),
        "FTU": (9, "FTU"),
        "MG/L": (9, "MG/L"),
        None: (9, None),
    }
    assert _collect_conversions(spark, standardise, expected) == expected
    assert (
        _collect_conversions(spark, lambda df: standardise(standardise(df)), expected)
        == expected
    )


def test_v1_unit_conversion_uses_division_and_merges_aliases(spark):
    expected = {
        "µg/l": (9 / 1e3, "mg/l"),
        "PPM": (9, "mg/l"),
        "FTU": (9, "NTU"),
        "ntu": (9, "NTU"),
        "Ntu": (9, "Ntu"),
        "‰": (9, "ppt"),
        "no/ml": (900, "no/100ml"),
        "NO/ML": (9, "NO/ML"),
        "us/cm": (9, "uS/cm"),
        None: (9, None),
    }
    assert _collect_conversions(spark, v1.standardise, expected) == expected


@pytest.mark.parametrize(
    ("test_name", "unit", "flagged", "unflagged"),
    [
        (
            "pH",
            "PHUNITS",
            ["0.9", "14.1", "<1", ">14", "<=0.5"],
            ["1", "14", "<=1", "<20", ">0", ">=14"],
        ),
        (
            "Temperature of Water",
            "cel",
            [">50", ">=51", "-6"],
            ["-5", "50", ">=50", "x"],
        ),
        ("Conductivity: In Situ", "uS/cm", ["<0", "-1"], ["<=0", "1e9", ">1e9"]),
        ("Temperature of Water", "deg f", [], ["99"]),
        ("pH", None, [], ["99"]),
    ],
)
def test_flags_only_results_definitely_outside_plausible_range(
    spark, test_name, unit, flagged, unflagged
):
    def is_flagged(raw_result):
        value = parsing.parse_number(parsing.without_qualifier(raw_result))
        return limits.is_implausible(
            F.lit(test_name), F.lit(unit), value, parsing.leading_qualifier(raw_result)
        )

    check(
        spark,
        is_flagged,
        dict.fromkeys(flagged, True) | dict.fromkeys(unflagged, False),
    )


def test_wgs84_coordinate_conversion(spark):
    records = [
        (651409.903, 313177.270, None, None),
        (None, None, 95.0, -2.0),
        (1.0, None),
        (1e300, 1e300),
    ]
    wgs84_df = with_wgs84_coordinates(
        rows.table(
            spark,
            "easting double, northing double, latitude double, longitude double",
            records,
        )
    )
    reference_point, *invalid_points = wgs84_df.select(
        "latitude", "longitude"
    ).collect()
    assert tuple(reference_point) == pytest.approx((52.657979, 1.716052), abs=6e-7)
    assert invalid_points == [(None, -2.0), (None, None), (None, None)]
