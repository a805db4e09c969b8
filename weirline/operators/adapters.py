"""Adapters from the two raw layouts to one typed observation schema.

No rows are filtered, and unrecognised columns, such as an archive id, pass through.

Parsing can run in two stages. With `details=False`, only the core columns that the cleaning rules read on every row are
parsed. The remaining *detail* columns stay raw strings until `with_parsed_details` parses them for selected rows.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.config import CleaningRules
from weirline.functions.building import ColumnSteps, built_once, first_match
from weirline.functions.keys import sample_id
from weirline.functions.parsing import (
    leading_qualifier,
    parse_number,
    parse_time,
    without_qualifier,
)
from weirline.functions.text import normalised_code, stripped
from weirline.scaling.execution import split_codegen
from weirline.scaling.joins import lookup_join
from weirline.sources.layouts import API_LAYOUT, LAYOUTS, LEGACY_LAYOUT, SourceLayout

SHARED_COLUMNS = (
    "source_format",
    "row_id",
    "source_file",
    "record_id",
    "sample_id",
    "point_code",
    "point_label",
    "material",
    "sampled_at",
    "test_code",
    "test_name",
    "raw_result",
    "result_value",
    "qualifier",
    "raw_unit",
    "unit",
    "unit_status",
    "conversion_code",
    "purpose",
)
LEGACY_COLUMNS = (
    *SHARED_COLUMNS,
    "easting",
    "northing",
    "point_uri",
    "test_label",
    "interpretation",
    "is_compliance",
)
API_COLUMNS = (
    *SHARED_COLUMNS,
    "latitude",
    "longitude",
    "point_region",
    "point_area",
    "point_sub_area",
    "point_status",
    "point_type",
)

_CORE_FIELDS = (
    "record_id",
    "sample_time",
    "material",
    "test_name",
    "raw_result",
    "raw_unit",
)

# Parsers for the detail columns that aren't plain text, applied after stripping whitespace.
_COORDINATE_COLUMNS = ("easting", "northing", "latitude", "longitude")
_PARSERS = {"test_code": normalised_code} | dict.fromkeys(
    _COORDINATE_COLUMNS, parse_number
)


def _strip_columns(names: Iterable[str]) -> dict[str, Column]:
    return {name: stripped(F.col(name)) for name in names}


def has_unparsed_details(df: DataFrame) -> bool:
    """Return whether the detail columns of an adapted DataFrame are still raw strings."""
    return "_result_text" in df.columns


def detail(name: str) -> Column:
    """Parse `result_value`, `test_code` or a coordinate of partially parsed rows, only where the column is evaluated."""
    return (
        parse_number(F.col("_result_text"))
        if name == "result_value"
        else _PARSERS[name](stripped(F.col(name)))
    )


def _detail_steps(*layouts: SourceLayout) -> ColumnSteps:
    names = dict.fromkeys(
        name
        for layout in layouts
        for name in layout.headers
        if name not in _CORE_FIELDS
    )
    record_id, (default_format, *other_formats) = F.col("record_id"), (
        layout.source_format for layout in layouts
    )
    sample_id_cases = (
        (F.col("source_format") == source, sample_id(record_id, source))
        for source in other_formats
    )
    derived_columns = {
        "sample_id": first_match(sample_id_cases, sample_id(record_id, default_format)),
        "result_value": detail("result_value"),
    }
    return [
        _strip_columns(names),
        derived_columns
        | {name: _PARSERS[name](F.col(name)) for name in names if name in _PARSERS},
    ]


def _shared_column_exprs(
    layout: SourceLayout, rules: CleaningRules
) -> dict[str, Column]:
    sampled_at = parse_time(F.col("sample_time"), rules.time_formats)
    return {"source_format": F.lit(layout.source_format), "sampled_at": sampled_at}


def _legacy_steps(rules: CleaningRules) -> ColumnSteps:
    return [
        _strip_columns(_CORE_FIELDS) | {"_result_text": stripped(F.col("raw_result"))},
        {
            **_shared_column_exprs(LEGACY_LAYOUT, rules),
            "unit": F.col("raw_unit"),
            "unit_status": F.lit("SOURCE_NATIVE_LEGACY"),
            "conversion_code": F.lit("NONE"),
        },
    ]


def _short_unit_label(rules: CleaningRules) -> Column:
    if isinstance(rules.unit_labels, DataFrame):
        return F.col("_short_label")
    label_map = F.create_map(
        *(F.lit(text) for pair in rules.unit_labels for text in pair)
    ).cast("map<string,string>")
    return F.try_element_at(label_map, F.upper("raw_unit"))


def _api_steps(rules: CleaningRules) -> ColumnSteps:
    raw_unit, unit = F.col("raw_unit"), F.col("unit")
    status_cases = [
        (F.lower(unit).isin(*rules.non_quantitative_units), "NON_QUANTITATIVE"),
        (F.upper(raw_unit) == "UNITLESS VALUE", "UNITLESS_REVIEW_REQUIRED"),
        (unit != raw_unit, "REVIEWED_MAPPING"),
    ]
    return [
        _strip_columns(_CORE_FIELDS),
        {
            **_shared_column_exprs(API_LAYOUT, rules),
            "qualifier": leading_qualifier(F.col("raw_result")),
            "_result_text": without_qualifier(F.col("raw_result")),
            "unit": F.coalesce(_short_unit_label(rules), raw_unit),
        },
        {
            "unit_status": first_match(status_cases, "UNREVIEWED_RETAINED"),
            "conversion_code": F.when(unit != raw_unit, "LABEL_ONLY").otherwise("NONE"),
        },
    ]


@built_once
def _adapter_steps(
    layout: SourceLayout, rules: CleaningRules, details: bool
) -> ColumnSteps:
    first, *middle, last = (_legacy_steps if layout is LEGACY_LAYOUT else _api_steps)(
        rules
    )
    strip_exprs, parse_exprs = _detail_steps(layout) if details else ({}, {})
    return [first | strip_exprs, *middle, last | parse_exprs]


def _apply_steps(df: DataFrame, steps: ColumnSteps) -> DataFrame:
    for step in steps:
        df = split_codegen(df).withColumns(step)
    return split_codegen(df.drop("_result_text") if "result_value" in steps[-1] else df)


def adapt_legacy(
    raw_df: DataFrame, rules: CleaningRules = CleaningRules(), details: bool = True
) -> DataFrame:
    """Parse the legacy layout. It has a separate qualifier column, so a result such as '<3' is not numeric."""
    return _apply_steps(
        LEGACY_LAYOUT.conform(raw_df), _adapter_steps(LEGACY_LAYOUT, rules, details)
    )


def adapt_api(
    raw_df: DataFrame, rules: CleaningRules, details: bool = True
) -> DataFrame:
    """Parse the API layout, splitting qualifiers from results and abbreviating unit names."""
    raw_df = API_LAYOUT.conform(raw_df)
    steps = _adapter_steps(API_LAYOUT, rules, details)
    if not isinstance(rules.unit_labels, DataFrame):
        return _apply_steps(raw_df, steps)
    mappings_df = rules.unit_labels.toDF("_long_label", "short")
    lookup_df = mappings_df.groupBy("_long_label").agg(
        F.min("short").alias("_short_label")
    )
    joined_df = lookup_join(
        raw_df.withColumn("_long_label", F.upper(stripped(F.col("raw_unit")))),
        lookup_df,
        ["_long_label"],
    )
    return _apply_steps(joined_df, steps).drop(*lookup_df.columns)


def union_sources(
    legacy_df: DataFrame, api_df: DataFrame, rules: CleaningRules, details: bool = True
) -> DataFrame:
    """Adapt and union both raw sources, filling missing columns with null. `details=False` defers detail parsing."""
    return adapt_legacy(legacy_df, rules, details).unionByName(
        adapt_api(api_df, rules, details), allowMissingColumns=True
    )


@built_once
def _conditional_detail_steps(only_where: str) -> ColumnSteps:
    strip_exprs, parse_exprs = (list(step.items()) for step in _detail_steps(*LAYOUTS))
    # Stripping the detail columns of both layouts in one step would generate a method too large to compile.
    steps = strip_exprs[::2], strip_exprs[1::2], parse_exprs
    return [
        {name: F.when(F.col(only_where), value) for name, value in step}
        for step in steps
    ]


def with_parsed_details(df: DataFrame, only_where: str) -> DataFrame:
    """Parse the deferred detail columns of both sources where column `only_where` is true. Set them to null elsewhere."""
    return _apply_steps(df, _conditional_detail_steps(only_where))
