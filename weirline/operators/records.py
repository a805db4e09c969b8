"""Build clean records from screened rows: deduplicate, convert units, flag implausible results and add coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.building import ColumnSteps, built_once, with_steps
from weirline.functions.geo import grid_to_wgs84_steps
from weirline.functions.keys import record_hash
from weirline.functions.limits import is_implausible
from weirline.functions.parsing import season
from weirline.functions.text import empty_as_null, is_non_empty
from weirline.functions.units import (
    normalise_micro_sign,
    convert_units,
    fix_test_name_spelling,
)
from weirline.operators.categories import with_category
from weirline.scaling.execution import filter_without_pushdown, split_codegen
from weirline.scaling.groups import first_per_key
from weirline.scaling.joins import HashSet, LookupTable, filter_duplicate_hashes

# Legacy and API rows are never deduplicated against each other; only the cutover keeps the sources from overlapping.
RECORD_KEY = ("source_format", "record_id")
DEDUP_ORDER = ("source_file", "row_id")

# The canonical input columns of `finalise_records` and `with_wgs84_coordinates`.
VALUE_COLUMNS = (
    "point_code",
    "point_label",
    "sample_id",
    "material",
    "sampled_at",
    "test_code",
    "test_name",
    "result_value",
    "qualifier",
    "unit",
    "conversion_code",
    "easting",
    "northing",
    "latitude",
    "longitude",
)


def is_publishable() -> Column:
    """Check whether a screened row passed every rule and has a record id to deduplicate on."""
    return F.isnull("drop_reason") & is_non_empty(F.col("record_id"))


def deduplicate_records(screened: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the first publishable row per record, in file name order. Equal measurements with different ids are kept."""
    return first_per_key(
        filter_without_pushdown(screened, is_publishable()),
        [*scope, *RECORD_KEY],
        DEDUP_ORDER,
    )


def record_key_hash() -> Column:
    """Return a 64-bit hash of the record key. Collisions are rare but possible."""
    return F.xxhash64(*RECORD_KEY)


def find_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return all rows of duplicated records. Most records are unique and are filtered out without being parsed."""
    return filter_without_pushdown(
        filter_duplicate_hashes(rows, record_key_hash()),
        is_non_empty(F.col("record_id")),
    )


def provenance_aggregates() -> list[Column]:
    """Return aggregate expressions for a record's row count and source files."""
    files = F.array_join(F.sort_array(F.collect_set("source_file")), ";")
    return [F.count("*").alias("copy_count"), files.alias("source_files")]


def build_provenance_lookup(canonical: DataFrame) -> LookupTable:
    """Build a lookup table of `provenance_aggregates` for each duplicated record, including its dropped rows."""
    duplicates = find_duplicate_rows(canonical.select(*RECORD_KEY, "source_file"))
    return LookupTable(duplicates.groupBy(*RECORD_KEY).agg(*provenance_aggregates()))


def deduplicate_with_provenance(
    screened: DataFrame, provenance: LookupTable
) -> DataFrame:
    """Apply `deduplicate_records` and add `copy_count` and `source_files` from the `build_provenance_lookup` result.

    Only duplicate candidates are sorted, shuffled and joined. All other rows stay in their input partitions.
    """
    candidates, unique_rows = HashSet(provenance.rows, record_key_hash()).split(
        screened, record_key_hash()
    )
    deduplicated = provenance.join_to(
        deduplicate_records(candidates), RECORD_KEY, hot={}
    )
    combined = deduplicated.unionByName(
        filter_without_pushdown(unique_rows, is_publishable()), allowMissingColumns=True
    )
    files = F.coalesce("source_files", "source_file", F.lit(""))
    return combined.withColumns(
        {"copy_count": F.coalesce("copy_count", F.lit(1)), "source_files": files}
    )


@built_once
def _unit_conversion_steps() -> ColumnSteps:
    return [
        {
            "unit": normalise_micro_sign(F.col("unit")),
            "test_name": fix_test_name_spelling(F.col("test_name")),
        },
        convert_units(F.col("result_value"), F.col("unit"), F.col("conversion_code")),
    ]


def standardise(rows: DataFrame) -> DataFrame:
    """Convert results to standard units and correct the misspelt test name. Idempotent."""
    return with_steps(rows, _unit_conversion_steps())


@built_once
def _plausibility_flag() -> Column:
    return is_implausible(
        F.col("test_name"), F.col("unit"), F.col("result_value"), F.col("qualifier")
    )


def flag_plausibility(standardised: DataFrame) -> DataFrame:
    """Add `plausibility_flag` to the output of `standardise`."""
    return standardised.withColumn("plausibility_flag", _plausibility_flag())


@built_once
def _grid_conversion_steps() -> ColumnSteps:
    return grid_to_wgs84_steps(F.col("easting"), F.col("northing"))


def with_wgs84_coordinates(rows: DataFrame) -> DataFrame:
    """Set WGS 84 `latitude` and `longitude` from existing values, falling back to converted grid coordinates.

    Each coordinate is independently set to null if it is out of range. No rows are dropped.
    """
    input_columns = rows.columns
    steps = _grid_conversion_steps() if "easting" in input_columns else []
    temp_columns = {name for step in steps for name in step}

    def resolve_coordinate(name: str, max_degrees: int) -> Column:
        value = F.coalesce(
            *(
                source
                for source in (name, f"_{name}")
                if source in input_columns or source in temp_columns
            )
        )
        return F.when(F.abs(value) <= max_degrees, value)

    coordinates = {
        "latitude": resolve_coordinate("latitude", 90),
        "longitude": resolve_coordinate("longitude", 180),
    }
    return with_steps(split_codegen(rows), [*steps, coordinates]).drop(*temp_columns)


@built_once
def _final_column_exprs() -> dict[str, Column]:
    string_columns = (
        "point_code",
        "point_label",
        "material",
        "test_code",
        "test_name",
        "qualifier",
        "unit",
    )
    return {
        **{name: empty_as_null(F.col(name)) for name in string_columns},
        "plausibility_flag": _plausibility_flag(),
        "season": season(F.col("sampled_at")),
        "source_year": F.year("sampled_at"),
        "record_hash": record_hash(),
    }


def ensure_category(rows: DataFrame, workbook: DataFrame | None) -> DataFrame:
    """Add `category` if a workbook is provided and screening hasn't added it already."""
    return (
        rows
        if workbook is None or "category" in rows.columns
        else with_category(rows, workbook)
    )


def finalise_records(
    valid_rows: DataFrame, workbook: DataFrame | None = None
) -> DataFrame:
    """Derive the published columns from valid canonical rows, including `category` if a workbook is provided.

    Categories are keyed on the source's spelling of the test name, so the lookup runs before the name is corrected.
    """
    return split_codegen(
        standardise(ensure_category(valid_rows, workbook))
    ).withColumns(_final_column_exprs())
