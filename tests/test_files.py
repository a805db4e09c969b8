"""Test CSV parsing, from bytes and from disk, against the standard library's reader."""

import codecs
import csv
import hashlib
import io
import random
from dataclasses import astuple
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import plain_csv, rows
from tests.comparing import assert_rows_equal, create_duckdb_views
from tests.plain_csv import ReferenceCsvFile
from weirline.operators.v1 import NULL_STRINGS
from weirline.plans.publication import get_release_store
from weirline.queries import files, first_generation
from weirline.queries.sql import SqlRegistry
from weirline.sources.layouts import API_LAYOUT, LEGACY_LAYOUT

API_HEADER = ",".join(API_LAYOUT.required.values())

# Synthetic edge-case and malformed files.
EDGE_CASE_FILES = {
    "empty.csv": b"",
    "mark only.csv": codecs.BOM_UTF8,
    "blank lines.csv": b"\n\r\n\n",
    "header only.csv": API_HEADER.encode(),
    "late header.csv": f'\r\n\n{API_HEADER}\r\n\r\n1,"",NA\r\n \n""\n2,"a,""b""\r\nc",5" pipe,2026-01-01'.encode(),
    "marked.csv": codecs.BOM_UTF8
    + f'"x\ny",{API_HEADER}\n0,é,,,2026-01-01,,,,,,,,surplus\n'.encode(),
    "late latin.csv": rows.make_csv_bytes(
        API_LAYOUT, *[{}] * 40, {"raw_unit": "µg/l"}, encoding="latin-1"
    ),
    "long field.csv": rows.make_csv_bytes(
        API_LAYOUT, {"point_label": 'é "and",\n' * 3000}, {}
    ),
    "twice.csv": f"{API_HEADER},unit,id,unit\n1\n".encode(),
    "hybrid.csv": ",".join(
        sorted({*API_LAYOUT.required.values(), *LEGACY_LAYOUT.required.values()})
    ).encode(),
    "legacy.csv": rows.make_csv_bytes(LEGACY_LAYOUT, {}),
    "partial.csv": b"id,result,Unit\n1,2,3\n",
    "shared.csv": b"result,determinand.notation\n",
    "undated.csv": rows.make_csv_bytes(API_LAYOUT, {"sample_time": "soon"}),
    "UPPER.CSV": rows.make_csv_bytes(API_LAYOUT, {}),
}


def _random_file(seed: int) -> bytes:
    """Generate a well-formed CSV file of random fields using characters that affect CSV parsing."""
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(
        rng.sample(list(API_LAYOUT.headers.values()), len(API_LAYOUT.headers))
    )
    for _ in range(30):
        fields = (
            rng.choices('",\n\r é\\a', k=rng.randrange(5))
            for _ in range(rng.randrange(20))
        )
        writer.writerow(map("".join, fields))
    return buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))


EDGE_CASE_FILES |= {f"random {seed}.csv": _random_file(seed) for seed in range(12)}


@pytest.fixture(scope="module")
def delivered(medium_dir) -> list[ReferenceCsvFile]:
    api_cases = [
        ReferenceCsvFile(-n, -1, "api_raw", name, content)
        for n, (name, content) in enumerate(EDGE_CASE_FILES.items(), 1)
    ]
    legacy_cases = [
        ReferenceCsvFile(-101, -2, "legacy_raw", "2001.csv", b""),
        ReferenceCsvFile(-102, -2, "legacy_raw", "2001 copy.csv", b"a\nb\n"),
        ReferenceCsvFile(
            -103,
            -3,
            "legacy_raw",
            "2002_x.csv",
            rows.make_csv_bytes(LEGACY_LAYOUT, {}, {}).replace(b"result,", b"Result,"),
        ),
        ReferenceCsvFile(-104, -4, "notes", "2003.csv", b"a\nb\n"),
    ]
    return plain_csv.load_raw_files(medium_dir) + api_cases + legacy_cases


@pytest.fixture(scope="module")
def data_dir(delivered, medium_dir, tmp_path_factory) -> str:
    """Copy the input tables to a temporary directory, adding the edge-case files to raw_files."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in (
        "file_rewrites",
        "rule_terms",
        "unit_labels",
        "unitless_allowlist",
        "test_categories",
    ):
        pq.write_table(
            pq.read_table(f"{medium_dir}/{name}.parquet"),
            tables_dir / f"{name}.parquet",
        )
    schema = pq.read_schema(f"{medium_dir}/raw_files.parquet")
    pq.write_table(
        pa.table(list(zip(*map(astuple, delivered))), schema=schema),
        tables_dir / "raw_files.parquet",
    )
    return str(tables_dir)


def manifests(delivered) -> dict[int, list]:
    return {
        archive: plain_csv.build_expected_manifest(delivered, archive)
        for archive in {file.archive_id for file in delivered}
    }


def latest_file_bytes(data_dir: str) -> dict:
    writes = pq.read_table(f"{data_dir}/file_rewrites.parquet").to_pylist()
    return {
        row["file_id"]: row["file_bytes"]
        for row in sorted(writes, key=lambda w: (w["written_at"], w["write_id"]))
    }


def year_files(delivered) -> dict[tuple[int, int], ReferenceCsvFile]:
    candidates = (
        file
        for file in delivered
        if file.layout is LEGACY_LAYOUT and "2000" <= file.file_name[:4] <= "2025"
    )
    preferred_last = sorted(
        candidates,
        key=lambda file: (file.file_name[4:] != ".csv", file.file_name),
        reverse=True,
    )
    return {(file.archive_id, int(file.file_name[:4])): file for file in preferred_last}


@cache
def _record_schema(medium_dir: str, table: str) -> pa.Schema:
    return pq.read_schema(f"{medium_dir}/{table}.parquet")


def create_archive_database(
    archive_files: list[ReferenceCsvFile], data_dir: str, medium_dir: str
):
    """Return a DuckDB connection with one archive's files registered as the record tables."""
    conn = create_duckdb_views(data_dir)
    for table, layout in (
        ("legacy_measurements", LEGACY_LAYOUT),
        ("api_observations", API_LAYOUT),
        ("api_refresh", None),
    ):
        raw_rows = []
        for file in (file for file in archive_files if file.layout is layout):
            result_header = (
                "result" if file.lines and "result" in file.lines[0] else "Result"
            )
            headers = layout.headers | {"raw_result": result_header}
            for values in zip(*map(file.column, headers.values())):
                raw_rows.append(
                    {
                        "row_id": len(raw_rows),
                        "source_file": file.file_name,
                        **dict(zip(headers, values)),
                    }
                )
        conn.register(
            table, pa.Table.from_pylist(raw_rows, _record_schema(medium_dir, table))
        )
    return conn


def test_fingerprints(spark, data_dir, delivered):
    assert_rows_equal(
        files.fingerprint_files(spark, data_dir),
        [(file.file_id, *file.fingerprint) for file in delivered],
    )


def test_header_validation(spark, data_dir, delivered):
    expected = [(file.file_id, *file.verdict) for file in delivered if file.layout]
    assert len({status for _, status, _ in expected}) >= 7
    assert_rows_equal(files.check_headers(spark, data_dir), expected)


def test_profiles(spark, data_dir, delivered):
    assert_rows_equal(
        files.profile_files(spark, data_dir),
        [(f.file_id, *f.profile) for f in delivered if f.layout],
    )


def test_manifest(spark, data_dir, delivered):
    expected = [row for entries in manifests(delivered).values() for _, row in entries]
    assert_rows_equal(files.source_manifest(spark, data_dir), expected)


def test_raw_file_integrity(spark, data_dir, delivered):
    latest_bytes = latest_file_bytes(data_dir)
    expected = []
    for file in (
        file
        for entries in manifests(delivered).values()
        for file, row in entries
        if row[-4]
    ):
        (size, digest, _), end_bytes = file.fingerprint, latest_bytes.get(
            file.file_id, file.file_bytes
        )
        end_size, end_digest = (
            (None, None)
            if end_bytes is None
            else (len(end_bytes), hashlib.sha256(end_bytes).hexdigest())
        )
        check_results = (
            size == end_size,
            digest == end_digest,
            "PASS" if end_bytes == file.file_bytes else "FAIL",
        )
        expected.append(
            (
                file.file_id,
                file.archive_id,
                size,
                end_size,
                digest,
                end_digest,
                *check_results,
            )
        )
    assert_rows_equal(files.raw_integrity(spark, data_dir), expected)


def _expected_archive_outcome(entries: list, data_dir: str, medium_dir: str) -> tuple:
    selected_files = [file for file, row in entries if row[-3]]
    if not all(row[-4] for _, row in entries):
        return ("source_rejected",)
    if not any(file.layout is API_LAYOUT for file in selected_files):
        return ("no_api_source",)
    conn = create_archive_database(selected_files, data_dir, medium_dir)
    sql = SqlRegistry()
    raw_count, blank_id_count, valid_count = (
        conn.sql(sql["judged_rows"])
        .aggregate(
            "count(*), count(*) FILTER (coalesce(record_id, '') = ''), count(*) - count(reason)"
        )
        .fetchall()[0]
    )
    final_count, *metrics = (
        conn.sql(sql["chosen_records"])
        .filter("selection = 'unfiltered'")
        .aggregate(
            "count(*), count(*) FILTER (plausibility_flag), min(sampled_at), max(sampled_at)"
        )
        .fetchall()[0]
    )
    latest_bytes = latest_file_bytes(data_dir)
    failures = {
        "blank_record_id": blank_id_count,
        "identity_conflict": conn.sql(sql["repeated_identities"])
        .filter("is_conflict")
        .fetchall(),
        "no_rows": not final_count,
        "input_changed": any(
            latest_bytes.get(file.file_id, file.file_bytes) != file.file_bytes
            for file, _ in entries
        ),
    }
    return next(
        ((reason,) for reason, failed in failures.items() if failed),
        ("published", raw_count, final_count, valid_count - final_count, *metrics),
    )


def test_yearly_files(spark, data_dir, delivered):
    expected = []
    for key, file in year_files(delivered).items():
        labels = file.column(LEGACY_LAYOUT.headers["point_label"])
        expected.append(
            (
                *key,
                file.file_name,
                len(labels),
                sum((label or "") in NULL_STRINGS for label in labels),
            )
        )
    assert_rows_equal(first_generation.v1_year_files(spark, data_dir), expected)


def test_v1_archive_outcomes_match_reference(
    spark, data_dir, medium_dir, delivered, tmp_path
):
    selected_files = year_files(delivered)
    sql = SqlRegistry()
    expected = []
    for archive in {archive for archive, _ in selected_files}:
        archive_files = [
            file for file in selected_files.values() if file.archive_id == archive
        ]
        conn = create_archive_database(archive_files, data_dir, medium_dir)
        raw_count, valid_count = (
            conn.sql(sql["v1_judged_rows"])
            .aggregate("count(*), count(*) - count(reason)")
            .fetchall()[0]
        )
        final_count, *metrics = (
            conn.sql(sql["v1_datasets"])
            .filter("selection = 'unfiltered'")
            .aggregate(
                "count(*), count(*) FILTER (outlier_flag), count(*) - count(sampled_at)"
            )
            .fetchall()[0]
        )
        expected.append(
            (
                archive,
                len(archive_files),
                raw_count,
                final_count,
                valid_count - final_count,
                *metrics,
            )
        )
    assert_rows_equal(
        first_generation.v1_release_archives(spark, data_dir, str(tmp_path)), expected
    )
    published = get_release_store(spark, str(tmp_path), "v1_full").published()
    assert_rows_equal(published.read("archives_without_files"), [(-1,), (-4,)])
