"""Cleaning rules. Rows are tagged with the first rule they fail, so that every dropped row can be accounted for."""

import re
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.config import CleaningRules, Settings
from weirline.functions.building import built_once, first_match
from weirline.functions.parsing import timestamp_ntz_literal
from weirline.functions.text import (
    CODE_PADDING_PATTERN,
    WHITE_SPACE,
    contains_any,
    name_key,
    normalised_code,
    stripped,
)
from weirline.operators.adapters import detail, has_unparsed_details
from weirline.operators.categories import with_category
from weirline.scaling.joins import lookup_join, with_membership_flag
from weirline.vocabulary import CONTAMINANTS_CATEGORY

CUTOVER_REASONS = ("legacy_rows_excluded_at_cutover", "api_rows_before_cutover")
DROP_REASONS = (
    "invalid_dates",
    "outside_requested_year",
    "dummy_coordinates",
    "non_water_types",
    "unitless_value_not_allowlisted",
    "non_quantitative_units",
    "administrative_tests",
    "test_filter",
    "non_numeric_results",
)

# Placeholder grid coordinates that the legacy source uses for points with an unknown location.
PLACEHOLDER_EASTING = 500_000
PLACEHOLDER_NORTHINGS = range(1, 9)


def has_placeholder_position(typed: Callable[[str], Column] = F.col) -> Column:
    """Check whether `easting` and `northing` are placeholder coordinates."""
    return (typed("easting") == PLACEHOLDER_EASTING) & typed("northing").isin(
        *PLACEHOLDER_NORTHINGS
    )


def is_water(rules: CleaningRules) -> Column:
    """Check whether `material` exactly matches an accepted water type. Never null."""
    return F.coalesce(F.col("material").isin(rules.accepted_materials), F.lit(False))


def is_unitless() -> Column:
    """Check whether the row is a unitless API result. These are often scores rather than measurements."""
    return (F.col("source_format") == "api") & (F.lower("unit") == "unitless")


def _get_detail_accessor(rows: DataFrame) -> Callable[[str], Column]:
    """Return an accessor for typed detail columns. Unparsed details are parsed only for rows that reach the rule."""
    return detail if has_unparsed_details(rows) else F.col


def _allowlist_key(code: Column, name: Column) -> Column:
    # A normalised test name contains no tabs, so the composite key is unambiguous.
    return F.concat(name_key(name), F.lit("\t"), code)


def with_allowlist_flag(canonical: DataFrame, rules: CleaningRules) -> DataFrame:
    """Join in the `_listed` flag used by `is_allowlisted`. A no-op unless the allowlist is a DataFrame."""
    if not isinstance(rules.unitless_allowlist, DataFrame):
        return canonical
    entry_key = _allowlist_key(normalised_code(stripped(F.col("code"))), F.col("name"))
    entries = rules.unitless_allowlist.toDF("code", "name").select(
        entry_key.alias("_entry"), F.lit(True).alias("_listed")
    )
    join_key = F.when(
        is_unitless(),
        _allowlist_key(
            _get_detail_accessor(canonical)("test_code"), F.col("test_name")
        ),
    )
    return lookup_join(
        canonical.withColumn("_entry", join_key), entries.distinct(), ["_entry"]
    ).drop("_entry")


def is_allowlisted(
    rules: CleaningRules, typed: Callable[[str], Column] = F.col
) -> Column:
    """Check whether a unitless row's test code and name match an allowlist entry after normalisation. Never null."""
    if isinstance(rules.unitless_allowlist, DataFrame):
        return F.isnotnull("_listed")
    entries = [
        " ".join(name.split()).casefold()
        + "\t"
        + re.sub(CODE_PADDING_PATTERN, "", code.strip(WHITE_SPACE))
        for code, name in rules.unitless_allowlist
    ]
    return F.coalesce(
        _allowlist_key(typed("test_code"), F.col("test_name")).isin(entries),
        F.lit(False),
    )


def is_in_years(timestamp: Column, years: Sequence[int]) -> Column:
    """Check whether a timestamp falls in one of `years`, which must be in ascending order."""
    if years[-1] - years[0] + 1 == len(years):
        return timestamp.between(
            timestamp_ntz_literal(datetime(years[0], 1, 1)),
            timestamp_ntz_literal(datetime.max.replace(year=years[-1])),
        )
    return F.year(timestamp).isin(*years)


def reached_rule(reason: str) -> Column:
    """Check whether a screened row passed every rule before the given one."""
    return F.isnull("drop_reason") | F.col("drop_reason").isin(
        *DROP_REASONS[DROP_REASONS.index(reason) :]
    )


@built_once
def _period_rules(settings: Settings) -> list[tuple[Column, str]]:
    source = F.col("source_format")
    sampled_at = F.col("sampled_at")
    cutover = timestamp_ntz_literal(settings.cutover)
    return [
        (
            (source == "legacy") & (sampled_at >= cutover),
            "legacy_rows_excluded_at_cutover",
        ),
        ((source == "api") & (sampled_at < cutover), "api_rows_before_cutover"),
        (sampled_at.isNull(), "invalid_dates"),
        (~is_in_years(sampled_at, settings.years), "outside_requested_year"),
    ]


@built_once
def _drop_reason(
    rules: CleaningRules,
    settings: Settings,
    has_grid: bool,
    typed: Callable[[str], Column],
) -> Column:
    return first_match(
        [
            *_period_rules(settings),
            (
                has_placeholder_position(typed) if has_grid else F.lit(False),
                "dummy_coordinates",
            ),
            (~is_water(rules), "non_water_types"),
            (
                is_unitless() & ~is_allowlisted(rules, typed),
                "unitless_value_not_allowlisted",
            ),
            (
                F.lower("unit").isin(*rules.non_quantitative_units),
                "non_quantitative_units",
            ),
            (
                contains_any(F.col("_lower_name"), rules.administrative_fragments),
                "administrative_tests",
            ),
            (~F.coalesce("_selected", F.lit(False)), "test_filter"),
            (typed("result_value").isNull(), "non_numeric_results"),
        ]
    )


def count_tests(
    canonical: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Count rows per test name within the requested period and flag the tests that meet `min_test_count`.

    Counts include duplicates and rows that later rules drop, so a retained test can end up below the minimum.
    """
    in_period = first_match(_period_rules(settings)).isNull()
    counts = canonical.groupBy(*scope, "test_name").agg(
        F.count_if(in_period).alias("row_count")
    )
    named_tests = counts.filter(
        F.when(F.isnotnull("test_name"), F.col("row_count")) > 0
    )
    return named_tests.withColumn(
        "is_kept", F.col("row_count") >= settings.min_test_count
    )


def _mark_selected_tests(
    canonical: DataFrame,
    rules: CleaningRules,
    settings: Settings,
    workbook: DataFrame | None,
    scope: Sequence[str],
) -> DataFrame:
    if settings.mode == "electrochemistry":
        return canonical.withColumn(
            "_selected", F.col("test_name").isin(*rules.electrochemistry_tests)
        )
    if settings.mode == "contaminants":
        if workbook is None:
            raise ValueError("contaminants mode needs a category workbook")
        categorised = with_category(canonical, workbook, missing=None)
        return categorised.withColumn(
            "_selected", F.col("category") == CONTAMINANTS_CATEGORY
        )
    if settings.min_test_count <= 0:
        return canonical.withColumn("_selected", F.lit(True))
    frequent_tests = count_tests(canonical, settings, scope).filter("is_kept")
    return with_membership_flag(
        canonical, frequent_tests.select(*scope, "test_name"), "_selected"
    )


def apply_screening_rules(
    canonical: DataFrame,
    rules: CleaningRules,
    settings: Settings,
    workbook: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add `drop_reason`: the first rule that a canonical row fails, or null if it passes them all.

    The input may have unparsed detail columns.
    `scope` names columns that identify independent datasets, whose tests are counted separately.
    Contaminants mode also adds the `category` used for selection, null where the workbook assigns none.
    """
    marked = _mark_selected_tests(
        with_allowlist_flag(canonical, rules), rules, settings, workbook, scope
    )
    return (
        marked.withColumn("_lower_name", F.lower("test_name"))
        .withColumn(
            "drop_reason",
            _drop_reason(
                rules,
                settings,
                "easting" in canonical.columns,
                _get_detail_accessor(canonical),
            ),
        )
        .drop("_selected", "_listed", "_lower_name")
    )
