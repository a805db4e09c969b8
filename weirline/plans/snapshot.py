"""Snapshots that bundle raw sources with their cleaning configuration and expose the derived DataFrames."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from weirline.config import CleaningRules, Settings, V1Settings
from weirline.operators import v1
from weirline.operators.adapters import union_sources
from weirline.operators.records import (
    finalise_records,
    deduplicate_records,
    with_wgs84_coordinates,
    build_provenance_lookup,
    deduplicate_with_provenance,
)
from weirline.operators.screening import apply_screening_rules
from weirline.scaling.execution import run_in_parallel
from weirline.scaling.joins import LookupTable
from weirline.sources.tables import SourceTables

FINAL_COLUMNS = (
    "source_format",
    "record_id",
    "row_id",
    "source_file",
    "record_hash",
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
    "season",
    "source_year",
    "latitude",
    "longitude",
    "plausibility_flag",
    "category",
    "copy_count",
    "source_files",
)


def final_records(
    screened: DataFrame,
    provenance_lookup: LookupTable,
    workbook: DataFrame | None = None,
) -> DataFrame:
    """Return clean records with coordinates, identifiers and provenance, plus `category` if a workbook is given."""
    records = with_wgs84_coordinates(
        finalise_records(
            deduplicate_with_provenance(screened, provenance_lookup), workbook
        )
    )
    return records.select(
        *(name for name in FINAL_COLUMNS if workbook is not None or name != "category")
    )


@dataclass(frozen=True, eq=False)
class Snapshot:
    """The raw, string-typed legacy and API sources, with cleaning rules, settings and an optional category workbook.

    The workbook has the columns `test_name` and `category`.
    Each DataFrame is lazy and reads only the columns its consumer needs. Only the small lookups
    that it depends on, such as the frequent tests, are computed eagerly on first access.
    """

    legacy: DataFrame
    api: DataFrame
    rules: CleaningRules = field(default_factory=CleaningRules)
    settings: Settings = field(default_factory=Settings)
    workbook: DataFrame | None = None

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        workbook: str | None = None,
        **overrides
    ) -> "Snapshot":
        """Load a snapshot and the named workbook from a `SourceTables` directory, passing `overrides` to `Settings`."""
        settings = Settings(**overrides)
        tables = SourceTables(spark, data_dir)
        legacy, api, rules = run_in_parallel(
            spark, lambda: tables.legacy, lambda: tables.api, lambda: tables.rules
        )
        return cls(
            legacy,
            api,
            rules,
            settings,
            tables.workbook(workbook) if workbook else None,
        )

    @cached_property
    def canonical(self) -> DataFrame:
        """All raw rows in the canonical typed schema."""
        return union_sources(self.legacy, self.api, self.rules)

    @cached_property
    def screened(self) -> DataFrame:
        """All canonical rows with their `drop_reason`."""
        return apply_screening_rules(
            self.canonical, self.rules, self.settings, self.workbook
        )

    @cached_property
    def outline(self) -> DataFrame:
        """All raw rows, parsing only the columns the cleaning rules need for every row. Detail columns stay strings."""
        return union_sources(self.legacy, self.api, self.rules, details=False)

    @cached_property
    def screened_outline(self) -> DataFrame:
        """The partially parsed `outline` rows with the same `drop_reason` as in `screened`."""
        return apply_screening_rules(
            self.outline, self.rules, self.settings, self.workbook
        )

    @cached_property
    def _finished(self) -> DataFrame:
        return finalise_records(deduplicate_records(self.screened), self.workbook)

    @cached_property
    def records(self) -> DataFrame:
        """The clean, deduplicated records without `latitude` and `longitude`."""
        return self._finished.drop("latitude", "longitude")

    @cached_property
    def located_records(self) -> DataFrame:
        """The clean records with `latitude` and `longitude`."""
        return with_wgs84_coordinates(self._finished)

    @cached_property
    def final_records(self) -> DataFrame:
        """The clean records with coordinates, identifiers and the provenance of all their duplicates."""
        spark = self.legacy.sparkSession
        canonical = self.canonical
        screened, provenance_lookup = run_in_parallel(
            spark, lambda: self.screened, lambda: build_provenance_lookup(canonical)
        )
        return final_records(screened, provenance_lookup, self.workbook)


@dataclass(frozen=True, eq=False)
class V1Snapshot:
    """The raw legacy source and the DataFrames derived from it using the v1 rules."""

    legacy: DataFrame
    rules: CleaningRules = field(default_factory=CleaningRules)
    settings: V1Settings = field(default_factory=V1Settings)
    workbook: DataFrame | None = None

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        workbook: str | None = None,
        **overrides
    ) -> "V1Snapshot":
        """Load a v1 snapshot and the named workbook from a `SourceTables` directory, passing `overrides` to `V1Settings`."""
        settings = V1Settings(**overrides)
        tables = SourceTables(spark, data_dir)
        legacy, rules = run_in_parallel(
            spark, lambda: tables.legacy, lambda: tables.rules
        )
        return cls(
            legacy, rules, settings, tables.workbook(workbook) if workbook else None
        )

    @cached_property
    def adapted(self) -> DataFrame:
        """All raw rows parsed into typed columns."""
        return v1.adapt_legacy_rows(self.legacy, self.rules)

    @cached_property
    def screened(self) -> DataFrame:
        """All adapted rows with their `drop_reason`."""
        return v1.screen(self.adapted, self.rules, self.settings, self.workbook)

    @cached_property
    def records(self) -> DataFrame:
        """The clean, deduplicated records without `latitude` and `longitude`."""
        return v1.finish(
            v1.deduplicate_by_natural_key(self.screened), self.settings, self.workbook
        )

    @cached_property
    def located_records(self) -> DataFrame:
        """The clean records with `latitude` and `longitude`."""
        return with_wgs84_coordinates(self.records)
