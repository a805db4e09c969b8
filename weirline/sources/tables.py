"""Readers for the Parquet source tables that hold an archive's raw rows, files and settings."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.config import CleaningRules
from weirline.scaling.execution import estimate_size_bytes
from weirline.sources.filesystem import Folder
from weirline.sources.layouts import API_LAYOUT, LEGACY_LAYOUT, SourceLayout
from weirline.sources.settings_files import RULE_TABLES, read_rules

# Compressed text is expensive to parse for its size, so use smaller partitions than a file scan would.
_MIN_BYTES_PER_TASK = 512 << 10
_MIN_SPLIT_BYTES = 4 << 20


def _string_columns_ddl(layout: SourceLayout) -> str:
    return ", ".join(f"{name} string" for name in layout.headers)


LEGACY_SCHEMA = (
    f"row_id bigint, source_file string, {_string_columns_ddl(LEGACY_LAYOUT)}"
)
API_SCHEMA = f"row_id bigint, source_file string, downloaded_at timestamp_ntz, {_string_columns_ddl(API_LAYOUT)}"
FILE_SCHEMA = "file_id bigint, archive_id bigint, folder string, file_name string, file_bytes binary"
REWRITE_SCHEMA = (
    "write_id bigint, file_id bigint, written_at timestamp_ntz, file_bytes binary"
)
WORKBOOK_SCHEMA = "row_id bigint, workbook string, test_name string, category string"


class SourceTables:
    """The source tables at `<folder>/<name>.parquet`, each a single file or a folder of part files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder.path}/{name}.parquet")

    def _spread(
        self, name: str, unique_key: str, schema: str | None = None
    ) -> DataFrame:
        """Read a table, repartitioning by `unique_key` if it has so few input splits that most cores would be idle."""
        df = self._read(name, schema)
        size_bytes = estimate_size_bytes(df)
        num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // _MIN_BYTES_PER_TASK,
        )
        return (
            df.repartition(num_partitions, unique_key)
            if num_partitions >= 2 * num_splits
            else df
        )

    # Read the record tables with their stored schema, so that a missing column is reported instead of read as null.

    @cached_property
    def legacy(self) -> DataFrame:
        """Yearly exports from the legacy source, as unparsed strings."""
        return self._spread("legacy_measurements", "row_id")

    @cached_property
    def api(self) -> DataFrame:
        """API downloads in the frozen snapshot, as unparsed strings."""
        return self._spread("api_observations", "row_id")

    @cached_property
    def refresh(self) -> DataFrame:
        """API downloads made after the snapshot was frozen."""
        return self._spread("api_refresh", "row_id")

    @cached_property
    def files(self) -> DataFrame:
        """Binary contents of the delivered CSV files, grouped into archives."""
        return self._spread("raw_files", "file_id", FILE_SCHEMA)

    @cached_property
    def rewrites(self) -> DataFrame:
        """Writes made to the delivered files during a run."""
        return self._read("file_rewrites", REWRITE_SCHEMA)

    @cached_property
    def workbooks(self) -> DataFrame:
        """The rows of all category workbooks."""
        return self._read("test_categories", WORKBOOK_SCHEMA)

    def workbook(self, name: str) -> DataFrame:
        """Return the rows of the named category workbook."""
        return self.workbooks.filter(F.col("workbook") == name)

    @cached_property
    def rules(self) -> CleaningRules:
        """The default cleaning rules, with each list overridden by its settings table if one exists."""
        existing_tables = (
            name for name in RULE_TABLES if self.folder.exists(f"{name}.parquet")
        )
        return read_rules(
            self.spark,
            {name: f"{self.folder.path}/{name}.parquet" for name in existing_tables},
        )
