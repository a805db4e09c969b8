"""Test shuffle volume and per-task input size for jobs that process records."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import rows
from tests.comparing import assert_rows_equal
from tests.plans import get_query_plan, collect_shuffle_stats
from weirline.config import CleaningRules, Settings
from weirline.plans.publication import DATASET_ONLY
from weirline.plans.release import publish_release, compute_work_id
from weirline.plans.snapshot import Snapshot
from weirline.queries.analyses import backfill_regions
from weirline.scaling import execution
from weirline.scaling.execution import materialise
from weirline.scaling.joins import HashSet
from weirline.sources import datasets
from weirline.sources.store import VersionedStore

UNIQUE, PAIRS = 2000, 100
ALL, RECORDS = UNIQUE + 2 * PAIRS, UNIQUE + PAIRS
ALL_TESTS_SETTINGS = Settings(min_test_count=0)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def legacy(spark):
    """Build legacy records that are mostly unique, with a few duplicated in a second file."""
    n = F.col("n")
    overrides = {
        "row_id": n.cast("long"),
        "record_id": F.concat(F.lit("id-"), n % RECORDS),
        "source_file": F.when(n < RECORDS, "2024.csv").otherwise("again.csv"),
    }
    numbered_df = rows.legacy(spark, {}).withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(ALL - 1)))
    )
    return materialise(numbered_df.repartition(2, "n").withColumns(overrides).drop("n"))


@pytest.fixture(params=[1 << 20, 1 << 10], ids=["exact", "sifted"])
def broadcast_limit(request, spark):
    """Set a broadcast limit that fits either the duplicate IDs or only a bitmap of them."""
    spark.conf.set("spark.weirline.maxBroadcastBytes", str(request.param))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.weirline.maxBroadcastBytes")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def splits(spark, monkeypatch) -> list[str]:
    """Capture the maxPartitionBytes setting in effect for each Parquet write."""
    split_sizes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return split_sizes


@pytest.fixture
def moved(monkeypatch) -> list[int]:
    """Capture the row count of each full-record shuffle required by a Parquet write."""
    row_counts = [0]
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        row_counts.extend(
            count
            for columns, count in collect_shuffle_stats(writer._df.select("*"))
            if "point_label" in columns
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return row_counts


def rows_per_file(output_dir) -> list[int]:
    return [
        pq.read_metadata(part).num_rows
        for part in output_dir.glob("**/clean_*.parquet/part-*")
    ]


def test_final_records_shuffle_only_duplicates(spark, legacy, broadcast_limit):
    records = Snapshot(
        legacy, rows.api(spark), settings=ALL_TESTS_SETTINGS
    ).final_records
    assert max(row_count for _, row_count in collect_shuffle_stats(records)) < 3 * PAIRS
    expected = [
        ("2024.csv", 1, "2024.csv", UNIQUE),
        ("2024.csv", 2, "2024.csv;again.csv", PAIRS),
    ]
    assert_rows_equal(
        records.groupBy("source_file", "copy_count", "source_files").count(), expected
    )


@pytest.mark.parametrize("mode", ["full", "electrochemistry"])
def test_release_limits_scan_and_sort_partition_sizes(
    spark, legacy, tmp_path, splits, monkeypatch, mode
):
    monkeypatch.setattr(execution, "SORT_ROWS", 150)
    snapshot = Snapshot(legacy, rows.api(spark), settings=Settings(mode=mode))
    release = publish_release(snapshot, str(tmp_path), DATASET_ONLY).raise_if_refused()
    assert (
        sum(rows_per_file(tmp_path))
        == datasets.read_csv(release.run).count()
        == RECORDS
    )
    assert max(rows_per_file(tmp_path)) < 300
    assert (
        set(splits) == {str(execution.MAX_SCAN_PARTITION_BYTES)}
        and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    )


@pytest.mark.parametrize(
    "own, inside", [("1g", str(16 << 20)), ("64MB", str(16 << 20)), ("4k", "4k")]
)
def test_scan_partition_size_is_only_lowered_and_is_restored_on_error(
    spark, own, inside
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    with pytest.raises(ZeroDivisionError), execution.limit_scan_partition_size(session):
        with execution.limit_scan_partition_size(session):
            pass
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == inside
        raise ZeroDivisionError
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_region_backfill_avoids_full_shuffle(spark, small_dir, tmp_path, moved):
    backfill_regions(spark, small_dir, str(tmp_path))
    assert (
        max(moved)
        < VersionedStore(spark, str(tmp_path))
        .published()
        .read("regional_records")
        .count()
        / 2
    )


@pytest.mark.parametrize("members", [10, 300, 5000])
def test_hash_set_splits_rows_exactly_regardless_of_bitmap_selectivity(
    spark, broadcast_limit, members
):
    df, key = spark.range(6000), F.xxhash64("id")
    matched_df, unmatched_df = HashSet(spark.range(members), key).divide(df, key)
    assert_rows_equal(matched_df, [(number,) for number in range(members)])
    assert_rows_equal(unmatched_df, [(number,) for number in range(members, 6000)])


def test_input_fingerprint_does_not_serialise_rows_to_text(spark, monkeypatch):
    plans = []
    original_first = type(spark.range(1)).first
    monkeypatch.setattr(
        type(spark.range(1)),
        "first",
        lambda df: plans.append(get_query_plan(df)) or original_first(df),
    )
    inputs = [
        [("x", None)],
        [(None, "x")],
        [("x", "")],
        [("x", None)] * 2,
        [("x", None)],
    ]
    dfs = [
        rows.table(spark, "unit string, `odd.name` string", data).repartition(2)
        for data in inputs
    ]
    *work_ids, repeated_id = (
        compute_work_id(Settings(), CleaningRules(), DATASET_ONLY, df) for df in dfs
    )
    assert len(set(work_ids)) == 4 and repeated_id == work_ids[0]
    assert plans and not [plan for plan in plans if "struct(unit" in plan]


@pytest.mark.parametrize("mode", ["full", "electrochemistry"])
def test_release_sorts_at_most_one_output_file_per_task(
    spark, legacy, tmp_path, monkeypatch, mode
):
    monkeypatch.setattr(execution, "SORT_ROWS", 40)
    sorted_row_counts = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        writer.is_divided = bool(columns)
        return original_partition_by(writer, *columns)

    def make_write_spy(original_write):
        def spy_write(writer, *args, **kwargs):
            original_write(writer, *args, **kwargs)
            # Before a partitioned write, each task sorts all its rows.
            if getattr(writer, "is_divided", False):
                partition_sizes = writer._df.groupBy(F.spark_partition_id()).count()
                sorted_row_counts.extend(
                    row["count"] for row in partition_sizes.collect()
                )

        return spy_write

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    for file_format in ("csv", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            make_write_spy(getattr(DataFrameWriter, file_format)),
        )
    snapshot = Snapshot(legacy, rows.api(spark), settings=Settings(mode=mode))
    release = publish_release(snapshot, str(tmp_path), DATASET_ONLY).raise_if_refused()
    assert datasets.read_csv(release.run).count() == RECORDS
    assert max(sorted_row_counts) == max(rows_per_file(tmp_path))
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


@pytest.mark.parametrize("days, is_sampled", [(60, False), (3, True)])
def test_release_uses_range_partitioning_only_for_skewed_days(
    spark, legacy, tmp_path, monkeypatch, days, is_sampled
):
    monkeypatch.setattr(execution, "SORT_ROWS", 150)
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    index = F.col("row_id") % RECORDS
    day = F.date_add(
        F.lit("2023-12-30").cast("date"), (index % days * 3).cast("int")
    ).cast("string")
    overrides = {
        "sample_time": day,
        "raw_result": index,
        "point_code": F.when(index % 7 > 0, index % 7),
    }
    raw_df = legacy.withColumns(
        {name: value.cast("string") for name, value in overrides.items()}
    )
    release = publish_release(
        Snapshot(raw_df, rows.api(spark)), str(tmp_path), DATASET_ONLY
    ).raise_if_refused()
    assert any("rangepartitioning" in plan for plan in plans) == is_sampled
    assert max(rows_per_file(tmp_path)) <= (300 if is_sampled else 150)

    output_rows = (
        datasets.with_file_row_number(datasets.read_parquet(release.run))
        .orderBy("file_position")
        .collect()
    )
    assert [row.result for row in output_rows] == sorted(
        range(RECORDS), key=lambda n: (n % days, n % 7 or 7, str(n))
    )
    quality = release.summary["data_quality"]
    assert release.run.info["dataset"] == "clean_full_2023_2024"
    assert [
        quality[name] for name in ("final_rows", "point_count", "located_rows")
    ] == [RECORDS, 6, RECORDS]
