"""Conversion of results to common units."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirline.functions.building import first_match


class UnitConversion(NamedTuple):
    """Multiply by `factor` to get `unit`; `code` records the conversion in the audit trail."""

    factor: float
    unit: str
    code: str


# Scale-only conversions, keyed by lower-case source unit. Near-equivalent units,
# such as ppm and mg/l, are deliberately not merged.
UNIT_CONVERSIONS = {
    "ug/l": UnitConversion(1e-3, "mg/l", "UG_L_TO_MG_L_DIV_1000"),
    "ng/l": UnitConversion(1e-6, "mg/l", "NG_L_TO_MG_L_DIV_1000000"),
    "pg/l": UnitConversion(1e-9, "mg/l", "PG_L_TO_MG_L_DIV_1000000000"),
    "g/l": UnitConversion(1e3, "mg/l", "G_L_TO_MG_L_MUL_1000"),
    "ms/cm": UnitConversion(1e3, "uS/cm", "MS_CM_TO_US_CM_MUL_1000"),
    "no/ml": UnitConversion(1e2, "no/100ml", "NO_ML_TO_NO_100ML_MUL_100"),
    "no/ul": UnitConversion(1e5, "no/100ml", "NO_UL_TO_NO_100ML_MUL_100000"),
    "no/10ul": UnitConversion(1e4, "no/100ml", "NO_10UL_TO_NO_100ML_MUL_10000"),
}


class V1Conversion(NamedTuple):
    """A v1 conversion rule. It divides where the current rules multiply, so results can differ in the last bit."""

    source: str
    unit: str
    multiplier: float = 1.0
    divisor: float = 1.0
    any_case: bool = True


# The v1 conversions, which also merge near-equivalent units.
V1_CONVERSIONS = (
    V1Conversion("ug/l", "mg/l", divisor=1e3),
    V1Conversion("ng/l", "mg/l", divisor=1e6),
    V1Conversion("pg/l", "mg/l", divisor=1e9),
    V1Conversion("g/l", "mg/l", multiplier=1e3),
    V1Conversion("ppm", "mg/l"),
    V1Conversion("ms/cm", "uS/cm", multiplier=1e3),
    V1Conversion("ftu", "NTU"),
    V1Conversion("ntu", "NTU", any_case=False),
    V1Conversion("g/kg", "ppt"),
    V1Conversion("psu", "ppt"),
    V1Conversion("‰", "ppt"),
    V1Conversion("no/ml", "no/100ml", multiplier=1e2, any_case=False),
    V1Conversion("no/ul", "no/100ml", multiplier=1e5, any_case=False),
    V1Conversion("no/10ul", "no/100ml", multiplier=1e4, any_case=False),
)


def _replace_all(text: Column, variants: tuple[str, ...], replacement: str) -> Column:
    for variant in variants:
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    return text


def normalise_micro_sign(unit: Column) -> Column:
    """Replace both the micro sign and the Greek letter mu with 'u'."""
    return _replace_all(unit, ("\u00b5", "\u03bc"), "u")


def fix_test_name_spelling(test_name: Column) -> Column:
    """Correct the one known test name misspelling in the archive."""
    return _replace_all(test_name, ("Conductivity at 20C",), "Conductivity at 20 C")


def convert_units(
    value: Column, unit: Column, default_code: Column
) -> dict[str, Column]:
    """Return converted `result_value`, `unit` and `conversion_code`. Expects a unit from `normalise_micro_sign`."""
    lower_unit = F.lower(unit)
    matches = [
        (lower_unit == source, rule) for source, rule in UNIT_CONVERSIONS.items()
    ]
    return {
        "result_value": value
        * first_match(((match, rule.factor) for match, rule in matches), 1.0),
        "unit": first_match(
            [
                *((match, rule.unit) for match, rule in matches),
                (lower_unit == "us/cm", "uS/cm"),
            ],
            unit,
        ),
        "conversion_code": first_match(
            ((match, rule.code) for match, rule in matches), default_code
        ),
    }


def round_significant(value: Column) -> Column:
    """Round to twelve significant digits, so results differing only by floating-point conversion error compare equal."""
    return F.when(value.isNotNull(), F.format_string("%.11e", value).cast("double"))


def normalise_v1_unit(unit: Column) -> Column:
    """Normalise a trimmed unit to the spelling that the v1 conversions expect."""
    return _replace_all(
        normalise_micro_sign(unit), ("US/CM", "Us/cm", "us/cm"), "uS/cm"
    )


def convert_v1_units(value: Column, unit: Column) -> dict[str, Column]:
    """Return `result_value` and `unit` converted by the v1 rules. Expects a unit from `normalise_v1_unit`."""
    lower_unit = F.lower(unit)
    matches = [
        ((lower_unit if rule.any_case else unit) == rule.source, rule)
        for rule in V1_CONVERSIONS
    ]
    scaled = (
        (match, value * rule.multiplier / rule.divisor) for match, rule in matches
    )
    return {
        "result_value": first_match(scaled, value),
        "unit": first_match(((match, rule.unit) for match, rule in matches), unit),
    }
