"""The v1 cleaning rules, for reproducing datasets that were built from the yearly legacy files alone.

They read text without normalising it, keep undated rows, ignore qualifiers, merge near-equivalent units,
and deduplicate on sample time, sampling point, material and test.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.config import CleaningRules, V1Settings
from weirline.functions.building import ColumnSteps, built_once, first_match, with_steps
from weirline.functions.limits import is_v1_outlier
from weirline.functions.parsing import parse_number, parse_time, season
from weirline.functions.text import contains_any, stripped
from weirline.functions.units import (
    fix_test_name_spelling,
    convert_v1_units,
    normalise_v1_unit,
)
from weirline.operators.categories import UNCATEGORIZED
from weirline.operators.records import DEDUP_ORDER
from weirline.operators.screening import has_placeholder_position, is_water
from weirline.scaling.execution import filter_without_pushdown, split_codegen
from weirline.scaling.groups import first_per_key
from weirline.scaling.joins import lookup_join, with_membership_flag
from weirline.vocabulary import CONTAMINANTS_CATEGORY

DROP_REASONS = (
    "dummy_coordinates",
    "non_water_types",
    "non_quantitative_units",
    "administrative_tests",
    "rare_tests",
    "non_numeric_results",
)
NATURAL_KEY = ("sampled_at", "point_label", "material", "test_name")

# Strings that represent a missing value.
NULL_STRINGS = ("", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Units that only the current rules treat as non-quantitative.
_LATER_UNITS = {"no/year"}


def read_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is one of the `NULL_STRINGS`."""
    return F.when(~text.isin(*NULL_STRINGS), text)


@built_once
def _adapt_steps(rules: CleaningRules) -> ColumnSteps:
    file_year = F.regexp_extract("source_file", r"\A[0-9]{4}", 0).try_cast("int")
    return [
        {
            **{
                name: read_text(F.col(name))
                for name in ("point_label", "material", "test_name")
            },
            **{
                name: stripped(F.col(name))
                for name in ("sample_time", "raw_result", "easting", "northing")
            },
            "unit": F.when(
                read_text(F.col("raw_unit")).isNotNull(), stripped(F.col("raw_unit"))
            ),
        },
        {
            "sampled_at": parse_time(F.col("sample_time"), rules.time_formats),
            "result_value": parse_number(F.col("raw_result")),
            "easting": parse_number(F.col("easting")),
            "northing": parse_number(F.col("northing")),
        },
        {
            "season": season(F.col("sampled_at")),
            "source_year": F.coalesce(F.year("sampled_at"), file_year),
        },
    ]


def adapt_legacy_rows(
    raw: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Parse raw legacy rows into typed columns. Rows without a valid timestamp take their year from the file name."""
    for step in _adapt_steps(rules):
        raw = split_codegen(raw).withColumns(step)
    return raw


def build_category_lookup(workbook: DataFrame) -> DataFrame:
    """Map each exact `test_name` to the `category` in its last workbook row, without validation."""
    return workbook.groupBy("test_name").agg(
        F.max_by("category", "row_id").alias("category")
    )


def get_contaminant_tests(workbook: DataFrame) -> DataFrame:
    """Return the exact `test_name` of each test that the workbook categorises as a contaminant."""
    named_tests = build_category_lookup(workbook).filter(F.isnotnull("test_name"))
    return named_tests.filter(F.col("category") == CONTAMINANTS_CATEGORY).select(
        "test_name"
    )


def count_tests(
    adapted: DataFrame, settings: V1Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Count raw rows per exact test name and flag the tests that meet `min_test_count`."""
    counts = (
        adapted.filter(F.isnotnull("test_name"))
        .groupBy(*scope, "test_name")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn("is_kept", F.col("row_count") >= settings.min_test_count)


def _mark_selected_tests(
    adapted: DataFrame,
    rules: CleaningRules,
    settings: V1Settings,
    workbook: DataFrame | None,
    scope: Sequence[str],
) -> DataFrame:
    if settings.mode == "electrochemistry":
        return adapted.withColumn(
            "_selected", F.col("test_name").isin(*rules.electrochemistry_tests)
        )
    if settings.mode == "contaminants":
        if workbook is None:
            raise ValueError("contaminants mode needs a category workbook")
        return with_membership_flag(
            adapted, get_contaminant_tests(workbook), "_selected"
        )
    if settings.min_test_count <= 0:
        return adapted.withColumn("_selected", F.lit(True))
    frequent_tests = count_tests(adapted, settings, scope).filter("is_kept")
    return with_membership_flag(
        adapted, frequent_tests.select(*scope, "test_name"), "_selected"
    )


@built_once
def _drop_reason(rules: CleaningRules) -> Column:
    excluded_units = sorted(set(rules.non_quantitative_units) - _LATER_UNITS)
    return first_match(
        [
            (has_placeholder_position(), "dummy_coordinates"),
            (~is_water(rules), "non_water_types"),
            (F.lower("unit").isin(excluded_units), "non_quantitative_units"),
            (
                contains_any(F.col("_lower_name"), rules.administrative_fragments),
                "administrative_tests",
            ),
            (~F.coalesce("_selected", F.lit(False)), "rare_tests"),
            (F.isnull("result_value"), "non_numeric_results"),
        ]
    )


def screen(
    adapted: DataFrame,
    rules: CleaningRules,
    settings: V1Settings,
    workbook: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add `drop_reason`: the first rule that an adapted row fails, or null if it passes them all."""
    return (
        _mark_selected_tests(adapted, rules, settings, workbook, scope)
        .withColumn("_lower_name", F.lower("test_name"))
        .withColumn("drop_reason", _drop_reason(rules))
        .drop("_selected", "_lower_name")
    )


@built_once
def _unit_conversion_steps() -> ColumnSteps:
    return [
        {
            "unit": normalise_v1_unit(F.col("unit")),
            "test_name": fix_test_name_spelling(F.col("test_name")),
        },
        convert_v1_units(F.col("result_value"), F.col("unit")),
    ]


def standardise(adapted: DataFrame) -> DataFrame:
    """Convert results to standard units, merging near-equivalent ones, and correct the misspelt test name."""
    return with_steps(adapted, _unit_conversion_steps())


@built_once
def _outlier_flag() -> Column:
    return is_v1_outlier(F.col("test_name"), F.col("result_value"))


def flag_outliers(standardised: DataFrame) -> DataFrame:
    """Add `outlier_flag` to the output of `standardise`."""
    return standardised.withColumn("outlier_flag", _outlier_flag())


def deduplicate_by_natural_key(
    screened: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the first valid row per `NATURAL_KEY`, in file order, even if the duplicates have different results."""
    valid_rows = filter_without_pushdown(screened, F.isnull("drop_reason")).withColumn(
        "test_name", fix_test_name_spelling(F.col("test_name"))
    )
    return first_per_key(valid_rows, [*scope, *NATURAL_KEY], DEDUP_ORDER)


def finish(
    valid_rows: DataFrame, settings: V1Settings, workbook: DataFrame | None = None
) -> DataFrame:
    """Derive the published columns from valid rows, including `category` if a workbook is provided."""
    records = standardise(valid_rows)
    if settings.flag_outliers:
        records = flag_outliers(records)
    if workbook is None:
        return records
    return lookup_join(records, build_category_lookup(workbook), ["test_name"]).fillna(
        {"category": UNCATEGORIZED}
    )
