"""Readers for a run's small, manually maintained inputs: rule tables and the category workbook."""

from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.config import CleaningRules
from weirline.errors import SchemaValidationError, SourceValidationError
from weirline.scaling.execution import materialise
from weirline.scaling.joins import MAX_IN_LIST_SIZE
from weirline.sources.filesystem import Folder

RULE_TABLES = {
    "rule_terms": ("rule_name", "term"),
    "unit_labels": ("long_label", "short_label"),
    "unitless_allowlist": ("test_code", "test_name"),
}

# Maps each rule_name in `rule_terms` to the `CleaningRules` field it populates.
_TERM_LIST_FIELDS = {
    "water_type": "water_types",
    "denied_word": "denied_words",
    "non_quantitative_unit": "non_quantitative_units",
    "administrative_fragment": "administrative_fragments",
    "electrochemistry_test": "electrochemistry_tests",
}

WORKBOOK_HEADERS = {"List of Tests": "test_name", "Final Category": "category"}

# Default file names for the category workbook, in order of preference.
WORKBOOK_NAMES = ("List of tests kept and categories", "categories", "test_categories")
WORKBOOK_FORMATS = ("xlsx", "csv", "parquet")


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, header=True, multiLine=True, escape='"')


def _read_rule_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    schema = ", ".join(f"{column} string" for column in RULE_TABLES[name])
    df = (
        _read_csv(spark, path)
        if path.endswith(".csv")
        else spark.read.schema(schema).parquet(path)
    )
    return df.select(*RULE_TABLES[name]).dropna()


def read_rules(
    spark: SparkSession, paths: Mapping[str, str], **options
) -> CleaningRules:
    """Load the cleaning rules, overriding the default lists with any `RULE_TABLES` supplied as Parquet or CSV.

    Small tables are inlined as literals in the query plan. If they are large, the unit labels and the allow-list stay
    DataFrames and are joined instead, with the same results. `options` are passed through to `CleaningRules`.
    """
    tables = {name: _read_rule_table(spark, name, path) for name, path in paths.items()}
    tagged_tables = [table.select(F.lit(name), "*") for name, table in tables.items()]
    rows = (
        reduce(DataFrame.union, tagged_tables).coalesce(1).take(MAX_IN_LIST_SIZE + 1)
        if tagged_tables
        else []
    )
    if len(rows) <= MAX_IN_LIST_SIZE:
        overrides = {
            name: [row[1:] for row in rows if row[0] == name] for name in tables
        }
    else:
        overrides = {
            name: materialise(table.distinct()) for name, table in tables.items()
        }
    if (terms := overrides.pop("rule_terms", None)) is not None:
        terms = terms.collect() if isinstance(terms, DataFrame) else terms
        overrides |= {
            field: [term for name, term in terms if name == rule]
            for rule, field in _TERM_LIST_FIELDS.items()
        }
    return CleaningRules(**overrides, **options)


def find_workbook(spark: SparkSession, path: str | None, *folders: str) -> str | None:
    """Resolve the path of a project's category workbook.

    A relative `path` is resolved against `folders` first, then the working directory. If no path is given, return
    the first file in `folders` that has a default name, or None if there is none.
    """
    default_names = [
        f"{name}.{fmt}" for name in WORKBOOK_NAMES for fmt in WORKBOOK_FORMATS
    ]
    names = (
        default_names
        if not path
        else [] if path.startswith("/") or ":/" in path else [path]
    )
    candidates = [f"{folder}/{name}" for folder in folders for name in names] + (
        [path] if path else []
    )
    resolved_path = next(
        (candidate for candidate in candidates if Folder(spark, candidate).exists()),
        None,
    )
    if path and not resolved_path:
        raise SourceValidationError(f"the workbook {path} does not exist")
    return resolved_path


def read_workbook(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read a category workbook from CSV, Parquet or XLSX (requires openpyxl). Return None if no path is given.

    The workbook is materialised up front, so the run sees a consistent snapshot even if the file is edited.
    """
    if not path:
        return None
    if path.endswith(".xlsx"):
        pandas_df = pd.read_excel(path, dtype=str, keep_default_na=False)
        sheet = spark.createDataFrame(
            pandas_df, ", ".join(f"`{name}` string" for name in pandas_df.columns)
        )
    else:
        sheet = (
            _read_csv(spark, path)
            if path.endswith(".csv")
            else spark.read.parquet(path)
        )
    sheet = sheet.withColumnsRenamed(WORKBOOK_HEADERS)
    missing = [
        header for header, name in WORKBOOK_HEADERS.items() if name not in sheet.columns
    ]
    if missing:
        raise SchemaValidationError(
            f"the workbook {path} lacks the columns {', '.join(missing)}"
        )
    row_id = (
        F.col("row_id")
        if "row_id" in sheet.columns
        else F.monotonically_increasing_id()
    )
    return materialise(sheet.select(row_id.alias("row_id"), "test_name", "category"))
