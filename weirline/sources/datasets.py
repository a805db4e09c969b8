"""Output format of published datasets: column headers, sort order, and CSV and Parquet I/O."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.functions.building import select_existing_columns
from weirline.functions.text import empty_as_null
from weirline.scaling.execution import run_in_parallel, one_file_per_task
from weirline.scaling.joins import lookup_join
from weirline.sources.filesystem import Folder
from weirline.sources.store import Transaction, VersionView

# Internal column name -> output header, in output order. Identifier and provenance columns are not published.
OUTPUT_HEADERS = {
    "point_label": "Sampling Point",
    "material": "Type",
    "sampled_at": "Date",
    "test_name": "Test",
    "result_value": "result",
    "qualifier": "ResultQualifier",
    "unit": "Unit",
    "season": "Season",
    "source_year": "SourceYear",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "plausibility_flag": "PlausibilityFlag",
    "category": "Category",
}
V1_OUTPUT_HEADERS = {
    "point_label": "Sampling Point",
    "material": "Type",
    "sampled_at": "Date",
    "test_name": "Test",
    "result_value": "result",
    "unit": "Unit",
    "season": "Season",
    "source_year": "SourceYear",
    "outlier_flag": "outlier_flag",
    "other_columns": "OtherColumns",
    "category": "Category",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

# Output sort order, ascending with nulls last. Ending with the unique key gives a total order and prevents skew.
SORT_COLUMNS = (
    "sampled_at",
    "point_code",
    "sample_id",
    "test_code",
    "source_format",
    "record_id",
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_sort_keys(scope: Sequence[str] = ()) -> list[Column]:
    """Return the dataset sort keys, prefixed by the `scope` columns. Empty codes are treated as null."""
    keys = (
        empty_as_null(F.col(name)) if name.endswith("_code") else F.col(name)
        for name in SORT_COLUMNS
    )
    return [*map(F.asc, scope), *(key.asc_nulls_last() for key in keys)]


def to_output_columns(
    records: DataFrame, headers: Mapping[str, str], scope: Sequence[str] = ()
) -> DataFrame:
    """Select the scope and output columns present in `records` and apply the output headers."""
    return select_existing_columns(records, [*scope, *headers]).withColumnsRenamed(
        dict(headers)
    )


def to_internal_columns(
    dataset: DataFrame, headers: Mapping[str, str] = OUTPUT_HEADERS
) -> DataFrame:
    """Rename the output headers of a published dataset back to internal column names."""
    return dataset.withColumnsRenamed(
        {header: name for name, header in headers.items()}
    )


def _format_for_csv(dataset: DataFrame) -> DataFrame:
    return dataset.withColumn("Date", F.col("Date").cast("string"))


def write_dataset(
    txn: Transaction, stem: str, *dfs: DataFrame, scope: Sequence[str] = ()
) -> None:
    """Write materialised DataFrames to `<stem>.csv` and `<stem>.parquet`, partitioned by `scope`.

    Both outputs are directories of part files. Reading the files in name order preserves the input row order.
    Pass scopes with different schemas as separate `dfs`. The Parquet output is then read with their merged schema.
    """
    schema = StructType(
        list({field.name.lower(): field for df in dfs for field in df.schema}.values())
    )
    csv_path, parquet_path = (
        txn.claim(f"{stem}.{fmt}", schema) for fmt in ("csv", "parquet")
    )

    def write_csv() -> None:
        for df in dfs:
            _format_for_csv(df).write.partitionBy(*scope).csv(
                csv_path, mode="append", **CSV_OPTIONS
            )

    def write_parquet() -> None:
        for df in dfs:
            df.write.partitionBy(*scope).parquet(
                parquet_path, mode="append", compression="zstd"
            )

    run_in_parallel(txn.spark, write_csv, write_parquet)
    txn.info["dataset"] = stem


def _copy_to_csv(parquet_df: DataFrame, target_dir: Folder) -> None:
    """Copy a scan of sorted Parquet part files to CSV, preserving row order without a shuffle.

    Spark assigns file splits to tasks by size, so each split is written separately and then renamed in source order.
    """
    split_id = F.concat_ws(
        "@", "_metadata.file_name", F.lpad(F.col("_metadata.file_block_start"), 16, "0")
    )
    indexed_df = parquet_df.select(
        "*", split_id.alias("stretch"), F.col("_metadata.row_index").alias("_index")
    )
    sorted_df = (
        _format_for_csv(indexed_df)
        .sortWithinPartitions("stretch", "_index")
        .drop("_index")
    )
    temp_name = f"_stretches-{uuid4().hex[:8]}"
    temp_dir = Folder(parquet_df.sparkSession, f"{target_dir.path}/{temp_name}")
    with one_file_per_task(parquet_df.sparkSession):
        sorted_df.write.partitionBy("stretch").csv(
            temp_dir.path, mode="errorifexists", **CSV_OPTIONS
        )

    split_dirs = (name for name in temp_dir.names() if name.startswith("stretch=part-"))
    sorted_dirs = sorted(
        split_dirs, key=lambda name: (int(name.split("-")[1]), len(name), name)
    )
    files = [
        f"{temp_name}/{name}/{file}"
        for name in sorted_dirs
        for file in temp_dir.names(name)
    ]
    for part_number, file in enumerate(files):
        target_dir.move(file, f"part-{part_number:08}.csv")
    temp_dir.remove()
    if not files:
        _format_for_csv(parquet_df).write.csv(
            target_dir.path, mode="append", **CSV_OPTIONS
        )


def write_sorted_dataset(txn: Transaction, stem: str, dataset: DataFrame) -> None:
    """Like `write_dataset`, for an unmaterialised DataFrame. Write the sorted rows to Parquet, then copy to CSV."""
    csv_path, parquet_path = (
        txn.claim(f"{stem}.{fmt}", dataset.schema) for fmt in ("csv", "parquet")
    )
    dataset.write.parquet(parquet_path, compression="zstd")
    _copy_to_csv(txn.read(f"{stem}.parquet"), Folder(txn.spark, csv_path))
    txn.info["dataset"] = stem


def read_parquet(view: VersionView) -> DataFrame:
    """Read the Parquet dataset of a published or staged version."""
    return view.read(f"{view.info['dataset']}.parquet")


def read_csv(view: VersionView) -> DataFrame:
    """Read the CSV dataset of a published or staged version as strings. All scopes must have the same columns."""
    schema = ", ".join(f"`{name}` string" for name in read_parquet(view).columns)
    return view.spark.read.csv(
        view.paths(f"{view.info['dataset']}.csv"), schema, multiLine=True, **CSV_OPTIONS
    )


def with_file_row_number(dataset: DataFrame) -> DataFrame:
    """Add a 1-based `file_position` to a Parquet scan, following part file order without re-sorting the rows."""
    indexed_df = dataset.selectExpr(
        "_metadata.file_name AS _file", "_metadata.row_index AS _index", "*"
    )
    part_number = F.regexp_extract("_file", r"part-(\d+)", 1).cast("long")
    # The unpartitioned window holds only one row per part file.
    preceding_files = Window.orderBy(
        part_number, F.length("_file"), "_file"
    ).rowsBetween(Window.unboundedPreceding, -1)
    row_offset = F.coalesce(F.sum("count").over(preceding_files), F.lit(0))
    offsets = (
        indexed_df.groupBy("_file").count().select("_file", row_offset.alias("_before"))
    )
    position = F.col("_before") + F.col("_index") + 1
    return lookup_join(indexed_df, offsets, ["_file"]).select(
        position.alias("file_position"), *dataset.columns
    )
