"""Builders for small test inputs. All locations, IDs and values are synthetic."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirline.sources.layouts import SourceLayout
from weirline.sources.tables import (
    API_SCHEMA,
    FILE_SCHEMA,
    LEGACY_SCHEMA,
    WORKBOOK_SCHEMA,
)

RIVER = "RIVER / RUNNING SURFACE WATER"

_COMMON_DEFAULTS = {
    "point_code": "P1",
    "point_label": "Site 1",
    "material": RIVER,
    "test_code": "0061",
    "test_name": "pH",
}
_RAW_DEFAULTS = {
    "legacy": _COMMON_DEFAULTS
    | {
        "source_file": "2024.csv",
        "sample_time": "2024-03-05T10:15:00",
        "raw_result": "7.4",
        "raw_unit": "phunits",
        "easting": "300800",
        "northing": "102000",
    },
    "api": _COMMON_DEFAULTS
    | {
        "source_file": "a.csv",
        "downloaded_at": datetime(2026, 1, 1),
        "sample_time": "2025-11-02T09:30:00",
        "raw_result": "7.4",
        "raw_unit": "PH UNITS",
        "latitude": "50.5",
        "longitude": "-3",
    },
}

_RECORD_SCHEMA = (
    "source_format string, record_id string, point_code string, point_label string, sample_id string, material string, "
    "sampled_at timestamp_ntz, source_year int, test_name string, result_value double, qualifier string, unit string, "
    "latitude double, longitude double, plausibility_flag boolean"
)
_RECORD_DEFAULTS = {
    "source_format": "legacy",
    "point_code": "P1",
    "sample_id": "1",
    "material": RIVER,
    "test_name": "Zinc",
    "sampled_at": datetime(2024, 1, 1),
    "source_year": 2024,
    "result_value": 1.0,
    "unit": "mg/l",
    "plausibility_flag": False,
}


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def raw_rows(source_format: str, *changes: dict) -> list[dict]:
    """Build one raw row per dict of overrides, starting from valid defaults and a unique ID."""
    indexed_overrides = enumerate(changes, 1)
    return [
        _RAW_DEFAULTS[source_format] | {"row_id": n, "record_id": f"id-{n}"} | overrides
        for n, overrides in indexed_overrides
    ]


def legacy(spark: SparkSession, *changes: dict) -> DataFrame:
    return table(spark, LEGACY_SCHEMA, raw_rows("legacy", *changes))


def api(spark: SparkSession, *changes: dict) -> DataFrame:
    return table(spark, API_SCHEMA, raw_rows("api", *changes))


def records(spark: SparkSession, changes: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of cleaned records in the schema the analyses expect."""
    return table(
        spark,
        _RECORD_SCHEMA,
        (
            _RECORD_DEFAULTS | {"record_id": f"r{n:05}"} | overrides
            for n, overrides in enumerate(changes)
        ),
    )


def workbook(spark: SparkSession, *entries: tuple) -> DataFrame:
    return table(
        spark,
        WORKBOOK_SCHEMA,
        ((n, "sheet", *entry) for n, entry in enumerate(entries)),
    )


def make_csv_bytes(
    layout: SourceLayout, *changes: dict, encoding: str = "utf-8"
) -> bytes:
    """Return the bytes of a valid CSV file in the given layout."""
    buffer = io.StringIO()
    rows = (
        [row.get(name) for name in layout.headers]
        for row in raw_rows(layout.source_format, *changes)
    )
    csv.writer(buffer).writerows([layout.headers.values(), *rows])
    return buffer.getvalue().encode(encoding)


def files(spark: SparkSession, *entries: tuple[int, str, str, bytes]) -> DataFrame:
    """Create a DataFrame of raw files from (archive, folder, name, bytes) tuples, with file IDs starting at 1."""
    return table(
        spark, FILE_SCHEMA, ((n, *entry) for n, entry in enumerate(entries, 1))
    )
