"""Tests for physical plan properties that determine performance on large inputs."""

import re

import pytest

from tests import rows as made_up
from tests.comparing import assert_rows_equal
from tests.plans import get_plan_operators, get_query_plan
from weirline.operators import identity, statistics
from weirline.operators.records import find_duplicate_rows
from weirline.plans.snapshot import Snapshot
from weirline.queries.files import read_csv_records


@pytest.fixture(scope="module")
def snapshot(spark, small_dir) -> Snapshot:
    return Snapshot.from_tables(spark, small_dir, workbook="routine")


@pytest.mark.parametrize("table", ["located_records", "final_records"])
def test_cleaning_shuffles_once_and_stays_in_the_jvm(snapshot, table):
    operators = get_plan_operators(getattr(snapshot, table))
    assert operators.count("Exchange") == 1
    assert not [
        name
        for name in operators
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", name)
    ]


def test_partial_deduplication_runs_before_shuffle(snapshot):
    operators = get_plan_operators(snapshot.records)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_scans_prune_unused_columns(snapshot):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: .*",
            get_query_plan(statistics.rows_per_year(snapshot.records)),
        )
    )
    assert "sample_time" in read_schemas
    assert not re.search("point_label|point_code|purpose|latitude", read_schemas)


def test_timestamps_are_parsed_once_per_source(snapshot):
    assert get_query_plan(snapshot.records).count("$3-$1-$2") == 2


def test_collects_files_and_hashes_payloads_only_for_duplicate_ids(spark, either_route):
    duplicate_rows = [
        {
            "record_id": "x",
            "source_file": f"{number % 2}.csv",
            "raw_result": str(number % 3),
        }
        for number in range(60)
    ]
    snapshot = Snapshot(
        made_up.legacy(spark, {"record_id": "x"}),
        made_up.api(spark, *duplicate_rows, *[{}] * 100),
    )
    assert_rows_equal(
        find_duplicate_rows(snapshot.canonical)
        .groupBy("source_format", "record_id")
        .count(),
        [("api", "x", 60)],
    )
    assert "collect_set" not in get_query_plan(snapshot.final_records)

    summary_df = identity.repeated_identities(snapshot.canonical)
    assert_rows_equal(summary_df, [("api", "x", 60, "0.csv", "0.csv;1.csv", 3, True)])
    optimised_plan = summary_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        optimised_plan.rindex("collect_set")
        < optimised_plan.rindex("sha2")
        < optimised_plan.rindex("LeftSemi")
    )


def test_file_bytes_are_scanned_once(spark, small_dir):
    assert (
        len(
            re.findall(
                r"ReadSchema: .*file_bytes",
                get_query_plan(read_csv_records(spark, small_dir)),
            )
        )
        == 1
    )
