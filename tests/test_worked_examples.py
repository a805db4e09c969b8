"""Test reports and analyses on small synthetic datasets against hand-calculated expected results."""

import hashlib
import math
from datetime import date, datetime

import pytest

from tests import rows
from tests.comparing import assert_rows_equal
from tests.rows import RIVER
from weirline.analysis import comparability, samples, sketches, stations, synonyms
from weirline.config import CleaningRules, Settings, V1Settings
from weirline.operators import audit, comparisons, identity, statistics
from weirline.operators.adapters import adapt_api
from weirline.plans.snapshot import Snapshot, V1Snapshot
from weirline.scaling.execution import materialise
from weirline.vocabulary import CONTAMINANTS_CATEGORY

LEGACY_ROWS = (
    {"record_id": "P1-7-61"},
    {"record_id": "P1-7-61", "source_file": "2025.csv"},
    {"raw_result": "15", "sample_time": "2023-12-31 23:00"},
    {
        "raw_result": "15",
        "qualifier": "<",
        "raw_unit": "PHUNITS",
        "sample_time": "2024-07-01",
        "point_code": "P2",
        "point_label": "Site 2",
        "easting": None,
    },
    {"sample_time": "31/02/2024"},
    {"sample_time": "2025-10-13", "source_file": "2025.csv"},
    {"easting": "500000", "northing": "1"},
    {"material": "SOIL", "raw_result": " "},
    {"raw_unit": "coded"},
    {"test_name": "Rare", "raw_unit": None},
    {"raw_result": "1,200"},
    {},
)
API_ROWS = (
    {"raw_result": ">= 20"},
    {"sample_time": "2025-10-12", "raw_result": "<1"},
    {"test_name": "Zinc", "raw_unit": "UNITLESS VALUE", "raw_result": "<x"},
    {"test_name": "Zinc", "raw_unit": " ", "latitude": "91", "point_code": None},
)
METRES_PER_DEGREE = 6_371_008.8 * math.pi / 180


def day(day_of_month: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day_of_month, hour)


@pytest.fixture(scope="module")
def archive(spark) -> Snapshot:
    workbook = rows.workbook(
        spark, (" PH ", "physical"), ("pH", "physical"), ("Lead", "metals")
    )
    return Snapshot(
        rows.legacy(spark, *LEGACY_ROWS),
        rows.api(spark, *API_ROWS),
        CleaningRules(),
        Settings(min_test_count=2),
        workbook,
    )


@pytest.fixture(scope="module")
def screened(archive):
    return materialise(archive.screened)


@pytest.fixture(scope="module")
def final(archive):
    return materialise(archive.final_records)


@pytest.fixture(scope="module")
def old_archive(archive) -> V1Snapshot:
    return V1Snapshot(
        archive.legacy, CleaningRules(), V1Settings(min_test_count=2), archive.workbook
    )


@pytest.fixture(scope="module")
def old_final(old_archive):
    return materialise(old_archive.located_records)


def test_counts_rows_by_sample_year_and_once_per_category(final):
    assert_rows_equal(
        statistics.rows_per_year(final), [(2023, 1), (2024, 3), (2025, 2)]
    )
    assert_rows_equal(
        statistics.rows_per_category(final),
        [("physical", 5, 500 / 6), ("uncategorized", 1, 100 / 6)],
    )


def test_summarises_coverage_and_flags(final):
    expected = (
        6,
        2,
        2,
        1,
        2,
        datetime(2023, 12, 31, 23),
        datetime(2025, 11, 2, 9, 30),
        4,
        2,
        2,
    )
    assert_rows_equal(statistics.summarise_coverage(final), [expected])
    assert_rows_equal(
        statistics.summarise_coverage(final.limit(0)),
        [(0, 0, 0, 0, 0, None, None, 0, 0, 0)],
    )
    assert_rows_equal(statistics.flags_by_test(final), [("pH", "phunits", 2)])


def test_top_values_are_case_sensitive_and_rank_nulls_last_on_ties(final):
    assert_rows_equal(
        statistics.top_values(final),
        [
            ("material", 1, RIVER, 6, 100.0),
            ("test_name", 1, "pH", 5, 500 / 6),
            ("test_name", 2, "Zinc", 1, 100 / 6),
            ("unit", 1, "phunits", 4, 400 / 6),
            ("unit", 2, "PHUNITS", 1, 100 / 6),
            ("unit", 3, None, 1, 100 / 6),
        ],
    )


def test_audit_counts_reconcile_with_raw_rows(archive, screened):
    assert dict(audit.drop_audit(screened).collect()) == {
        "invalid_dates": 1,
        "outside_requested_year": 0,
        "dummy_coordinates": 1,
        "non_water_types": 1,
        "unitless_value_not_allowlisted": 1,
        "non_quantitative_units": 1,
        "administrative_tests": 0,
        "test_filter": 1,
        "non_numeric_results": 1,
        "duplicates_removed": 1,
    }
    assert_rows_equal(
        audit.integration_counts(screened, archive.settings), [(1, 1, 2, 1, 1)]
    )
    assert_rows_equal(
        audit.source_file_summary(screened, archive.settings),
        [
            ("legacy", "2024.csv", 2023, 10, 4, 40.0),
            ("legacy", "2025.csv", 2024, 2, 1, 50.0),
            ("api", "a.csv", 2025, 4, 2, 50.0),
        ],
    )


def test_units_are_listed_with_their_review_status(archive, screened):
    native_status = "SOURCE_NATIVE_LEGACY"
    assert_rows_equal(
        audit.unit_crosswalk(screened),
        [
            ("legacy", "phunits", "phunits", native_status, 9),
            *(
                ("legacy", unit, unit, native_status, 1)
                for unit in ("PHUNITS", "coded", "<NA>")
            ),
            ("api", "PH UNITS", "phunits", "REVIEWED_MAPPING", 2),
            ("api", "UNITLESS VALUE", "unitless", "UNITLESS_REVIEW_REQUIRED", 1),
            ("api", "", "", "UNREVIEWED_RETAINED", 1),
        ],
    )
    for entry, status in {
        ("61", "Lead"): "UNITLESS_REVIEW_REQUIRED",
        ("061.0", " ZINC"): "EXPLICIT_UNITLESS_ALLOWLIST",
    }.items():
        assert_rows_equal(
            audit.unitless_review(screened, CleaningRules(unitless_allowlist=[entry])),
            [("61", "zinc", status, 1, None, None)],
        )


def test_parsing_audit_distinguishes_blank_from_unparseable_values(archive):
    fields = audit.audit_parsing(archive.legacy, archive.api).collect()
    assert len(fields) == 12
    assert {
        tuple(field) for field in fields if field.blank_rows or field.unparsed_rows
    } == {
        ("legacy", "2024.csv", "sample_time", 10, 0, 1),
        ("legacy", "2024.csv", "raw_result", 10, 1, 1),
        ("legacy", "2024.csv", "easting", 10, 1, 0),
        ("api", "a.csv", "raw_result", 4, 0, 1),
    }


def test_record_hashes_provenance_and_observation_keys(final):
    deduplicated_df = final.filter("record_id = 'P1-7-61'").select(
        "record_hash", "copy_count", "source_files"
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (
                "HS2-" + hashlib.sha256(b"legacy|P1-7-61").hexdigest(),
                2,
                "2024.csv;2025.csv",
            )
        ],
    )
    keys = {
        row.record_id: row.observation_key
        for row in identity.count_observation_keys(final).collect()
    }
    fallback = f"2024-03-05 10:15:00|P1|Site 1|{RIVER}|61|pH|7.400000000e+00||phunits"
    assert keys["P1-7-61"] == "EA|P1|7|61|2024-03-05 10:15:00"
    assert keys["id-12"] == "FB|" + hashlib.sha1(fallback.encode()).hexdigest()


@pytest.mark.parametrize(
    "mode, expected", [("electrochemistry", "pH"), ("contaminants", "Aldrin")]
)
def test_v1_modes_match_exact_test_names(spark, mode, expected):
    raw_df = rows.legacy(
        spark,
        *(
            {"test_name": name}
            for name in ("pH", "pH ", "Aldrin", "ALDRIN", "Endrin", None)
        ),
    )
    workbook = rows.workbook(
        spark,
        ("Aldrin", CONTAMINANTS_CATEGORY),
        ("Endrin", CONTAMINANTS_CATEGORY),
        ("Endrin", "other"),
    )
    assert_rows_equal(
        V1Snapshot(raw_df, CleaningRules(), V1Settings(mode), workbook).records.select(
            "test_name"
        ),
        [(expected,)],
    )


def test_compares_pipeline_generations_row_by_row(archive, old_archive):
    shared_outcomes = (
        "duplicate",
        "dummy_coordinates",
        "non_water_types",
        "non_quantitative_units",
        "non_numeric_results",
    )
    assert_rows_equal(
        comparisons.compare_generations(
            archive.legacy,
            archive.api,
            CleaningRules(),
            old_archive.settings,
            archive.settings,
        ),
        [
            ("published", "published", 3, 0, 1),
            ("published", "invalid_dates", 1, 0, 0),
            ("published", "legacy_rows_excluded_at_cutover", 1, 0, 0),
            ("duplicate", "published", 1, 0, 0),
            ("rare_tests", "test_filter", 1, 0, 0),
            *((outcome, outcome, 1, 0, 0) for outcome in shared_outcomes),
        ],
    )


def test_refresh_diff_compares_only_latest_record_versions(spark):
    snapshot_df = rows.api(
        spark,
        {"record_id": "undone"},
        {"record_id": "respelt"},
        {"record_id": "absent"},
    )
    refreshed_df = rows.api(
        spark,
        {
            "record_id": "undone",
            "downloaded_at": datetime(2026, 3, 1),
            "source_file": "new.csv",
        },
        {
            "record_id": "undone",
            "downloaded_at": datetime(2026, 2, 1),
            "raw_result": "9",
        },
        {"record_id": "respelt ", "raw_result": "7.40"},
        {"record_id": "fresh"},
        {"record_id": " "},
    )
    assert_rows_equal(
        comparisons.diff_refreshed_records(
            adapt_api(snapshot_df, CleaningRules()),
            adapt_api(refreshed_df, CleaningRules()),
        ),
        [
            ("undone", "new.csv", "unchanged", "7.4", "7.4"),
            ("respelt", "a.csv", "corrected", "7.4", "7.40"),
            ("fresh", "a.csv", "added", None, "7.4"),
        ],
    )


def test_stations_use_latest_label_and_complete_coordinates(spark):
    def make_record(day_of_month: int, latitude: float | None, **overrides) -> dict:
        return {
            "sampled_at": day(day_of_month),
            "latitude": latitude,
            "longitude": -3.0,
            **overrides,
        }

    records = rows.records(
        spark,
        [
            make_record(1, 50.0, point_label="Café"),
            make_record(2, 50.01, point_label="Café", source_format="api"),
            make_record(3, None, material="GROUNDWATER", test_name=None),
            make_record(3, None, material="GROUNDWATER", test_name="Lead"),
            make_record(4, 51.0, point_code=None),
        ],
    )
    assert_rows_equal(
        stations.build_station_register(records),
        [("P1", "Café", 50.01, -3.0, "GROUNDWATER", day(1), day(3), 4, 3, 2)],
    )
    distance_m = 0.01 * METRES_PER_DEGREE
    assert_rows_equal(
        stations.compare_source_positions(records),
        [("P1", day(1), day(2), distance_m, True, True)],
        1e-7,
    )
    assert_rows_equal(
        comparability.detect_station_moves(records),
        [("P1", day(1).date(), day(2).date(), 50.01, -3.0, distance_m)],
        1e-7,
    )


def test_grid_detection_rates_floor_coordinates_to_cells(spark):
    results = [(2.0, None), (3.0, ">"), (9.0, "<"), (0.0, None)]
    overrides = [
        {
            "latitude": 50.3,
            "longitude": -0.1,
            "result_value": value,
            "qualifier": qualifier,
            "sampled_at": day(day_of_month),
        }
        for day_of_month, (value, qualifier) in enumerate(results, 1)
    ]
    records = rows.records(
        spark, [*overrides, overrides[2] | {"unit": None}, {"latitude": 50.3}]
    )
    expected = [
        (201, -1, "Zinc", "mg/l", 4, 2, 0.5, 3.0, day(2)),
        (201, -1, "Zinc", None, 1, 0, 0.0, None, None),
    ]
    assert_rows_equal(stations.compute_grid_detection_rates(records), expected)


def test_sample_matrix_averages_unflagged_results(spark):
    ph_fields = {"test_name": "pH", "unit": "PHunits"}
    overrides = [
        ph_fields | {"result_value": 6.0, "qualifier": "<"},
        ph_fields | {"result_value": 8.0},
    ]
    overrides += [
        ph_fields | {"result_value": 99.0, "plausibility_flag": True},
        {"test_name": "Calcium", "unit": "ug/l"},
    ]
    matrix_df = samples.sample_matrix(
        rows.records(spark, [*overrides, {"sample_id": "2"}, {"sample_id": None}])
    )
    assert_rows_equal(
        matrix_df,
        [
            ("P1", "1", day(1), RIVER, 4, 7.0, *[None] * 7),
            ("P1", "2", day(1), RIVER, 1, *[None] * 8),
        ],
    )


def test_synonyms_link_names_and_codes_transitively(spark):
    pairs = [
        ("01", "Zinc"),
        ("1.0", " ZINC"),
        ("2", "zinc"),
        ("2", "Metal Z"),
        ("zinc", "Lead"),
        ("3", " "),
    ]
    raw_df = rows.api(
        spark, *({"test_code": code, "test_name": name} for code, name in pairs)
    )
    synonym_group = ("metal z", 2, 2)
    assert_rows_equal(
        synonyms.find_determinand_synonyms(adapt_api(raw_df, CleaningRules())),
        [
            ("1", "zinc", 2, *synonym_group),
            ("2", "zinc", 1, *synonym_group),
            ("2", "metal z", 1, *synonym_group),
            ("zinc", "lead", 1, "lead", 1, 1),
        ],
    )


def test_frequent_series_count_duplicates_and_exclude_blank_names(spark):
    raw_df = rows.api(
        spark,
        {},
        {"point_code": " P1"},
        {},
        {"test_name": "PH"},
        {"point_code": "P2"},
        {"test_name": " "},
    )
    assert_rows_equal(
        sketches.find_frequent_series(raw_df, share=0.5), [("P1", "pH", 3, 5)]
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(final):
    legacy_ids = sorted(
        ["P1-7-61", "id-3", "id-4", "id-12"],
        key=lambda record_id: hashlib.sha256(f"legacy|{record_id}".encode()).digest(),
    )
    sample_df = sketches.draw_stratified_sample(final, per_stratum=2).select(
        "source_format", "record_id", "draw_no", "sample_weight"
    )
    expected = [
        ("legacy", legacy_ids[0], 1, 2.0),
        ("legacy", legacy_ids[1], 2, 2.0),
        ("api", "id-1", 1, 1.0),
        ("api", "id-4", 1, 1.0),
    ]
    assert_rows_equal(sample_df, expected)


def test_compares_modal_detection_limit_to_previous_year_with_nondetects(spark):
    results = [
        (2020, 4.0, "<"),
        (2020, 2.0, "<"),
        (2021, 5.0, None),
        (2022, 1.0, "<"),
        (2022, 1.0, "<="),
        (2022, 3.0, "<"),
        (2022, 7.0, None),
    ]
    records = rows.records(
        spark,
        (
            dict(zip(("source_year", "result_value", "qualifier"), result))
            for result in results
        ),
    )
    expected = [
        ("Zinc", "mg/l", 2020, 2, 2, 4.0, None),
        ("Zinc", "mg/l", 2022, 4, 3, 1.0, 0.25),
    ]
    assert_rows_equal(comparability.compute_detection_limit_history(records), expected)


def test_reports_mixed_units_and_replicate_agreement(spark):
    records = rows.records(
        spark,
        [
            {},
            {"result_value": 4.0},
            {"unit": "MG/L"},
            {"unit": None},
            {"test_name": "Lead"},
            {"test_name": "Lead", "unit": "Mg/l"},
        ],
    )
    assert_rows_equal(
        comparability.find_mixed_unit_tests(records), [("Zinc", 2, 4, "mg/l", 75.0)]
    )
    assert_rows_equal(
        comparability.compute_replicate_agreement(records),
        [("Zinc", "mg/l", 1, 2, 1, math.log(4) / math.sqrt(2))],
    )
