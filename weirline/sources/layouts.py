"""Layouts of the two raw sources: their required and optional columns and the corresponding CSV headers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.errors import SchemaValidationError

# Provenance of a raw row: its position in load order and its source file name.
PROVENANCE_COLUMNS = ("row_id", "source_file")


@dataclass(frozen=True, eq=False)
class SourceLayout:
    """Column layout of a raw source. `required` and `optional` map column names to CSV headers."""

    source_format: str
    folder: str
    required: dict[str, str]
    optional: dict[str, str]

    @property
    def headers(self) -> dict[str, str]:
        """Mapping of every column name to its CSV header."""
        return self.required | self.optional

    def conform(self, raw_df: DataFrame) -> DataFrame:
        """Validate that a raw table has the required columns, and add missing optional columns as null."""
        columns = set(raw_df.columns)
        missing = [
            name
            for name in (*PROVENANCE_COLUMNS, *self.required)
            if name not in columns
        ]
        if missing:
            raise SchemaValidationError(
                f"the {self.source_format} source lacks the columns {', '.join(missing)}"
            )
        null_columns = {
            name: F.lit(None).cast("string")
            for name in self.optional
            if name not in columns
        }
        return raw_df.withColumns(null_columns) if null_columns else raw_df


LEGACY_LAYOUT = SourceLayout(
    source_format="legacy",
    folder="legacy_raw",
    required={
        "record_id": "@id",
        "point_code": "sample.samplingPoint.notation",
        "point_label": "sample.samplingPoint.label",
        "sample_time": "sample.sampleDateTime",
        "material": "sample.sampledMaterialType.label",
        "test_code": "determinand.notation",
        "test_name": "determinand.definition",
        "raw_result": "result",
        "raw_unit": "determinand.unit.label",
        "qualifier": "resultQualifier.notation",
        "easting": "sample.samplingPoint.easting",
        "northing": "sample.samplingPoint.northing",
    },
    optional={
        "purpose": "sample.purpose.label",
        "point_uri": "sample.samplingPoint",
        "test_label": "determinand.label",
        "interpretation": "codedResultInterpretation.interpretation",
        "is_compliance": "sample.isComplianceSample",
    },
)

API_LAYOUT = SourceLayout(
    source_format="api",
    folder="api_raw",
    required={
        "record_id": "id",
        "point_code": "samplingPoint.notation",
        "point_label": "samplingPoint.prefLabel",
        "sample_time": "phenomenonTime",
        "material": "sampleMaterialType",
        "test_code": "determinand.notation",
        "test_name": "determinand.prefLabel",
        "raw_result": "result",
        "raw_unit": "unit",
        "latitude": "samplingPoint.latitude",
        "longitude": "samplingPoint.longitude",
    },
    optional={
        "purpose": "samplingPurpose",
        "point_region": "samplingPoint.region",
        "point_area": "samplingPoint.area",
        "point_sub_area": "samplingPoint.subArea",
        "point_status": "samplingPoint.samplingPointStatus",
        "point_type": "samplingPoint.samplingPointType",
    },
)

LAYOUTS = (LEGACY_LAYOUT, API_LAYOUT)
