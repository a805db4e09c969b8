import csv
import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.comparing import assert_rows_equal
from weirline.config import Settings
from weirline.errors import SourceIdentityConflictError, SourceValidationError
from weirline.operators import statistics
from weirline.plans.publication import (
    DATASET_ONLY,
    LOG_FILE,
    ReportOptions,
    get_release_store,
)
from weirline.plans.release import publish_release, stage_release
from weirline.plans.snapshot import Snapshot
from weirline.queries.sql import SqlRegistry
from weirline.sources import datasets
from weirline.sources.layouts import API_LAYOUT, LEGACY_LAYOUT
from weirline.sources.store import VersionedStore

SPECIAL_CHARS_LABEL = 'Weir, "old"\nsluice'


def read_csv_rows(view) -> list[list[str]]:
    """Read the header and rows of a dataset's CSV export in filename order, without Spark."""
    csv_dir = Path(view.paths(f"{view.info['dataset']}.csv")[0].removeprefix("file:"))
    parts = [
        list(csv.reader(path.read_text("utf-8").splitlines(True)))
        for path in sorted(csv_dir.glob("part-*"))
    ]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    first_txn = store.begin()
    conflicting_txn = store.begin()
    first_txn.replace("numbers", spark.range(2))
    conflicting_txn.replace("numbers", spark.range(5))
    assert "numbers" not in store.published()
    first_txn.commit()
    with pytest.raises(FileExistsError):
        conflicting_txn.commit()
    for _ in range(4):
        store.begin().commit()
    assert (
        store.published().version.number,
        store.published().read("numbers").count(),
    ) == (5, 2)
    assert store.unfinished_runs() == [conflicting_txn.version.run_id]
    assert [path.rsplit("/", 1)[1] for path in store.unused_runs()] == [
        conflicting_txn.version.run_id
    ]


def test_rejected_and_failed_runs_preserve_previous_release(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    empty_df = rows.legacy(spark)
    valid_snapshot = Snapshot(
        rows.legacy(spark, {}), rows.api(spark), settings=Settings(min_test_count=0)
    )
    first_release = publish_release(
        valid_snapshot, output_dir, DATASET_ONLY
    ).raise_if_refused()

    soil_row = {"record_id": "x", "material": "SOIL"}
    api_df = rows.api(
        spark, soil_row, soil_row | {"raw_result": "8"}, soil_row | {"record_id": "\t"}
    )
    workbook_df = rows.workbook(spark, ("pH", "a"), ("PH", "b"))
    rejected_release = publish_release(
        replace(valid_snapshot, legacy=empty_df, api=api_df, workbook=workbook_df),
        output_dir,
        DATASET_ONLY,
    )
    assert set(rejected_release.failures) == {
        "blank_record_ids",
        "identity_conflicts",
        "no_surviving_rows",
        "invalid_workbook",
    }
    assert_rows_equal(
        rejected_release.run.read("identity_conflicts").select("field_name"),
        [("raw_result",), ("result_value",)],
    )
    assert "blank_record_ids" in rejected_release.run.read_text(LOG_FILE)
    assert datasets.with_file_row_number(
        datasets.read_parquet(rejected_release.run)
    ).isEmpty()
    with pytest.raises(SourceIdentityConflictError):
        rejected_release.raise_if_refused()

    monkeypatch.setattr(statistics, "top_values", lambda records: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish_release(valid_snapshot, output_dir, ReportOptions(statistics=False))
    store = get_release_store(spark, output_dir, "full")
    assert store.published().version.run_id == first_release.run.version.run_id
    assert len(store.unfinished_runs()) == 2


def test_contaminants_mode_requires_complete_workbook_with_contaminants(
    spark, tmp_path
):
    workbook_df = rows.workbook(spark, ("Zinc", "metals"))
    snapshot = Snapshot(
        rows.legacy(spark, {}),
        rows.api(spark),
        settings=Settings("contaminants"),
        workbook=workbook_df,
    )
    release = publish_release(snapshot, str(tmp_path), DATASET_ONLY)
    assert set(release.failures) == {
        "no_contaminants",
        "unreviewed_analytes",
        "no_surviving_rows",
    }
    with pytest.raises(SourceValidationError, match="unreviewed_analytes"):
        release.raise_if_refused()


def test_resume_requires_unchanged_input_and_preserves_reports(spark, tmp_path):
    def make_snapshot(raw_result: str) -> Snapshot:
        raw_df = rows.legacy(spark, {"raw_result": raw_result})
        workbook_df = rows.workbook(spark, ("pH", "physical"))
        return Snapshot(
            raw_df,
            rows.api(spark),
            settings=Settings(min_test_count=0),
            workbook=workbook_df,
        )

    output_dir = str(tmp_path)
    staged_release = stage_release(make_snapshot("7"), output_dir, resumable=True)
    resumed_release = publish_release(make_snapshot("7"), output_dir, resumable=True)
    assert resumed_release.run.version.run_id == staged_release.run.version.run_id
    assert (
        len(get_release_store(spark, output_dir, "full").published().info["reports"])
        == resumed_release.table_sizes().count() - 1
        == 13
    )

    stage_release(make_snapshot("7"), output_dir, DATASET_ONLY, resumable=True)
    updated_release = publish_release(
        make_snapshot("8"), output_dir, DATASET_ONLY, resumable=True
    )
    assert_rows_equal(
        datasets.read_parquet(updated_release.run).select("result"), [(8.0,)]
    )


def test_release_does_not_checkpoint_record_level_data(spark, tmp_path, monkeypatch):
    raw_df = rows.legacy(spark, *[{}] * 50)
    row_counts = []
    original_checkpoint = type(raw_df).checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(raw_df), "checkpoint", spy_checkpoint)
    publish_release(
        Snapshot(raw_df, rows.api(spark)), str(tmp_path), DATASET_ONLY
    ).raise_if_refused()
    assert max(row_counts) <= 1


@pytest.mark.parametrize(
    "count, split_bytes", [(0, "128m"), (30_000, "128m"), (30_000, "4k")]
)
def test_csv_export_preserves_order_regardless_of_parquet_splits(
    spark, tmp_path, count, split_bytes
):
    session = spark.newSession()
    for name, value in {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "parquet.block.size": "2048",
    }.items():
        session.conf.set(name, value)
    numbers_df = (
        session.range(count).repartitionByRange(12, "id").sortWithinPartitions("id")
    )
    dataset_df = numbers_df.selectExpr(
        "id",
        "timestamp_ntz'2024-01-01' AS Date",
        "left(md5(string(id)), id div 3000) AS pad",
    )
    txn = VersionedStore(session, str(tmp_path)).begin()
    datasets.write_sorted_dataset(txn, "numbers", dataset_df)
    header, *csv_rows = read_csv_rows(txn)
    assert header == dataset_df.columns and [int(row[0]) for row in csv_rows] == list(
        range(count)
    )
    assert not [
        entry for entry in tmp_path.glob("runs/*/numbers.csv/*") if entry.is_dir()
    ]


@pytest.fixture
def project(tmp_path) -> Path:
    """Create a project directory with input files for 2024 and 2025."""
    samples = [
        {"record_id": f"P1-{sample}-61", "raw_result": result}
        for sample, result in (("x", 3), (9, 2), (10, 1))
    ]
    contents = {
        "legacy_raw/2024.csv": rows.make_csv_bytes(LEGACY_LAYOUT, *samples),
        "legacy_raw/2025.csv": rows.make_csv_bytes(
            LEGACY_LAYOUT,
            {"sample_time": "2025-01-01", "raw_result": "500", "raw_unit": "µg/l"},
            encoding="latin-1",
        ),
        "api_raw/a.csv": rows.make_csv_bytes(
            API_LAYOUT, {"point_label": SPECIAL_CHARS_LABEL, "raw_result": "<1"}
        ),
        "api_raw/a (1).csv": rows.make_csv_bytes(
            API_LAYOUT, {"point_label": SPECIAL_CHARS_LABEL, "raw_result": "<1"}
        ),
        "categories.csv": b"List of Tests,Final Category\nPH,physical\npH,physical\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return tmp_path


def build_cli_args(command: str, input_dir: Path, *extra_args: str) -> list[str]:
    filter_args = [
        "--start-year",
        "2024",
        "--end-year",
        "2025",
        "--min-test-count",
        "0",
    ]
    return [command, "--input-dir", str(input_dir), *filter_args, *extra_args]
