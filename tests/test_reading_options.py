"""Tests for large rule tables and file reader options."""

import logging
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.comparing import assert_rows_equal
from weirline.config import CleaningRules, Settings
from weirline.errors import SourceValidationError
from weirline.operators.adapters import adapt_legacy
from weirline.operators.audit import audit_parsing
from weirline.plans.snapshot import Snapshot
from weirline.sources import folders
from weirline.sources.settings_files import find_workbook, read_rules


def test_large_rule_tables_are_joined(spark, tmp_path, either_route):
    numbers = range(50_000)
    tables = {
        "unitless_allowlist": {
            "test_code": [f"00{n}.0" for n in numbers],
            "test_name": [f" SCORE  {n}" for n in numbers],
        },
        "unit_labels": {
            "long_label": [f"LONG {n}" for n in numbers],
            "short_label": ["unitless", "mg/l"] * 25_000,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.concat_tables([pa.table(columns)] * 2), tmp_path / name)
    rules = read_rules(spark, {name: str(tmp_path / name) for name in tables})
    score_row = {
        "test_code": "49999",
        "test_name": "Score 49999",
        "raw_unit": " long 2",
    }
    api_df = rows.api(
        spark,
        score_row,
        score_row | {"test_code": "7"},
        {"raw_unit": "LONG 49999"},
        {"raw_unit": "cubits"},
        {"raw_unit": None},
    )
    assert_rows_equal(
        Snapshot(
            rows.legacy(spark), api_df, rules, Settings(min_test_count=0)
        ).screened.select("row_id", "unit", "drop_reason"),
        [
            (1, "unitless", None),
            (2, "unitless", "unitless_value_not_allowlisted"),
            (3, "mg/l", None),
            (4, "cubits", None),
            (5, None, None),
        ],
    )


def test_custom_timestamp_formats_are_parsed_only_when_configured(spark):
    timestamps = ["2024/03/05", "5 Mar 2024", "31.03.2024 01:30", "31 Feb 2024"]
    raw_df = rows.legacy(spark, *({"sample_time": ts} for ts in timestamps))
    rules = CleaningRules(time_formats=["yyyy/MM/dd", "d MMM yyyy", "dd.MM.yyyy HH:mm"])
    expected = [
        datetime(2024, 3, 5),
        datetime(2024, 3, 5),
        datetime(2024, 3, 31, 1, 30),
        None,
    ]
    assert_rows_equal(
        adapt_legacy(raw_df, rules).select("row_id", "sampled_at"),
        enumerate(expected, 1),
    )
    assert adapt_legacy(raw_df).filter("sampled_at IS NOT NULL").isEmpty()


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "no-such-set"])
def test_fallback_encoding_must_be_single_byte(encoding):
    with pytest.raises(ValueError, match=encoding):
        CleaningRules(fallback_encoding=encoding)


def test_warns_when_water_type_contains_denylisted_word(caplog):
    with caplog.at_level(logging.WARNING):
        CleaningRules()
        assert not caplog.text
        assert CleaningRules(water_types=["WASTEWATER", "POND"]).accepted_materials == [
            "POND"
        ]
    assert "WASTEWATER" in caplog.text and "POND" not in caplog.text


def test_finds_workbook_in_project_root(spark, tmp_path):
    root = str(tmp_path)
    assert find_workbook(spark, None, root) is None
    for name in ("test_categories.csv", "categories.csv", "mine.csv"):
        (tmp_path / name).touch()
    assert find_workbook(spark, None, root) == f"{root}/categories.csv"
    assert (
        find_workbook(spark, "mine.csv", root)
        == find_workbook(spark, f"{root}/mine.csv")
        == f"{root}/mine.csv"
    )
    with pytest.raises(SourceValidationError, match="other.csv"):
        find_workbook(spark, "other.csv", root)


def test_workbook_hash_changes_when_part_file_changes(spark, tmp_path):
    for name, content in {
        "part-0": b"ab",
        "part-1": b"c",
        "_SUCCESS": b"not data",
    }.items():
        (tmp_path / name).write_bytes(content)
    before = folders.hash_small_file(spark, str(tmp_path))
    (tmp_path / "part-1").write_bytes(b"d")
    after = folders.hash_small_file(spark, str(tmp_path))
    assert (
        before["size_bytes"] == after["size_bytes"] == 3
        and before["sha256"] != after["sha256"]
    )
    assert folders.hash_small_file(spark, str(tmp_path / "absent")) is None
