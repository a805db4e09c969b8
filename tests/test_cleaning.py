import pytest

from tests import rows
from tests.comparing import assert_rows_equal
from weirline.config import CleaningRules, Settings, V1Settings
from weirline.errors import SchemaValidationError
from weirline.operators import audit, comparisons, identity
from weirline.operators.adapters import adapt_api, adapt_legacy
from weirline.operators.categories import audit_workbooks
from weirline.plans.snapshot import Snapshot, V1Snapshot
from weirline.vocabulary import CONTAMINANTS_CATEGORY, WATER_TYPES

ALL_TESTS_SETTINGS = Settings(min_test_count=0)


def get_rejection_reasons(snapshot: Snapshot, source_format: str = "legacy") -> list:
    screened = snapshot.screened.filter(f"source_format = '{source_format}'").select(
        "row_id", "drop_reason"
    )
    return [reason for _, reason in sorted(screened.collect())]


@pytest.mark.parametrize(
    "bad",
    [
        {"mode": "all"},
        {"years": range(2026, 2000)},
        {"cutover": "soon"},
        {"cutover": "2025-10-13T00:00Z"},
    ],
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError):
        Settings(**bad)


def test_default_water_types_contain_no_denylisted_terms():
    assert CleaningRules().accepted_materials == sorted(WATER_TYPES)
    assert CleaningRules(
        water_types=["Lagoon sediment", "SEA WATER"]
    ).accepted_materials == ["SEA WATER"]


def test_schema_validation_fails_only_for_missing_required_columns(spark):
    raw_df = rows.legacy(spark, {})
    assert adapt_legacy(raw_df.drop("purpose")).first().purpose is None
    with pytest.raises(SchemaValidationError, match="easting"):
        adapt_legacy(raw_df.drop("easting"))


def test_rejection_reason_is_first_failed_rule(spark):
    legacy_cases = [
        ({"sample_time": "2025-10-12 23:59:59.999"}, None),
        (
            {"sample_time": "2025-10-13", "material": "SOIL"},
            "legacy_rows_excluded_at_cutover",
        ),
        ({"sample_time": "unknown"}, "invalid_dates"),
        ({"sample_time": "1999-12-31 23:59"}, "outside_requested_year"),
        (
            {"easting": "500000.0", "northing": "8", "material": None},
            "dummy_coordinates",
        ),
        ({"easting": "500000", "northing": "1.5"}, None),
        ({"easting": None, "raw_unit": None, "test_name": None}, None),
        ({"material": "sea water"}, "non_water_types"),
        ({"material": None}, "non_water_types"),
        ({"raw_unit": "unitless"}, None),
        ({"raw_unit": " CODED\xa0"}, "non_quantitative_units"),
        ({"test_name": "weather : rain"}, "administrative_tests"),
        ({"test_name": "EquivXCarbon"}, None),
        ({"raw_result": "<3"}, "non_numeric_results"),
    ]
    api_cases = [
        ({"sample_time": "2025-10-13", "raw_result": "<3"}, None),
        ({"sample_time": "2025-10-12 23:59:59"}, "api_rows_before_cutover"),
        ({"sample_time": "2026-12-31 23:59:59.999999"}, None),
        ({"sample_time": "2027-01-01"}, "outside_requested_year"),
        (
            {"raw_unit": "Unitless Value", "test_code": "9004"},
            "unitless_value_not_allowlisted",
        ),
        (
            {
                "raw_unit": "UNITLESS VALUE",
                "test_code": "9004.0",
                "test_name": "Ionic Ratio",
            },
            None,
        ),
        (
            {"raw_unit": "unitless", "test_code": None, "test_name": "Ionic Ratio"},
            "unitless_value_not_allowlisted",
        ),
        ({"raw_unit": "MICROGRAM"}, "non_quantitative_units"),
    ]
    rules = CleaningRules(unitless_allowlist=[("09004", " IONIC  RATIO")])
    sources = (
        build(spark, *(row for row, _ in cases))
        for build, cases in ((rows.legacy, legacy_cases), (rows.api, api_cases))
    )
    snapshot = Snapshot(*sources, rules, ALL_TESTS_SETTINGS)
    assert get_rejection_reasons(snapshot) == [reason for _, reason in legacy_cases]
    assert get_rejection_reasons(snapshot, "api") == [reason for _, reason in api_cases]


def test_min_test_count_includes_rejected_rows_in_requested_years(spark):
    raw_df = rows.legacy(
        spark,
        {},
        {"material": "SOIL"},
        {"test_name": "Rare"},
        {"test_name": "Rare", "sample_time": "2022-01-01"},
    )
    snapshot = Snapshot(
        raw_df, rows.api(spark), settings=Settings(years=[2021, 2024], min_test_count=2)
    )
    assert get_rejection_reasons(snapshot) == [
        None,
        "non_water_types",
        "test_filter",
        "outside_requested_year",
    ]


def test_modes_filter_on_test_name_before_standardisation(spark):
    raw_df = rows.legacy(
        spark,
        {"test_name": "Conductivity at 20 C"},
        {"test_name": "Conductivity at 20C"},
    )
    workbook = rows.workbook(
        spark, ("CONDUCTIVITY  AT 20c", CONTAMINANTS_CATEGORY + " ")
    )
    electrochemistry, contaminants = (
        Snapshot(raw_df, rows.api(spark), settings=Settings(mode), workbook=workbook)
        for mode in ("electrochemistry", " Contaminants")
    )
    assert get_rejection_reasons(electrochemistry) == [None, "test_filter"]
    assert_rows_equal(
        contaminants.records.select("row_id", "test_name"),
        [(2, "Conductivity at 20 C")],
    )
    assert_rows_equal(
        audit.unreviewed_analytes(contaminants.screened, workbook),
        [("sheet", "61", "Conductivity at 20 C", 1)],
    )


def test_empty_rule_lists_are_supported(spark):
    snapshot = Snapshot(
        rows.legacy(spark),
        rows.api(spark, {}),
        CleaningRules((), (), (), (), (), {}),
        ALL_TESTS_SETTINGS,
    )
    assert get_rejection_reasons(snapshot, "api") == ["non_water_types"]


def test_deduplication_keeps_first_valid_row_and_preserves_replicates(spark):
    api_df = rows.api(
        spark,
        {"record_id": "x", "source_file": "c.csv"},
        {"record_id": " x ", "source_file": "b.csv"},
        {"record_id": "x", "source_file": "a.csv", "raw_result": "lost"},
        {"record_id": "X"},
        {"record_id": " "},
    )
    snapshot = Snapshot(
        rows.legacy(spark, {"record_id": "x"}), api_df, settings=ALL_TESTS_SETTINGS
    )
    assert_rows_equal(
        snapshot.final_records.select(
            "source_format", "row_id", "copy_count", "source_files"
        ),
        [
            ("legacy", 1, 1, "2024.csv"),
            ("api", 2, 3, "a.csv;b.csv;c.csv"),
            ("api", 4, 1, "a.csv"),
        ],
    )
    assert_rows_equal(
        snapshot.records.select("source_format", "row_id"),
        [("legacy", 1), ("api", 2), ("api", 4)],
    )
    assert_rows_equal(audit.dedup_summary(snapshot.screened), [(1, 5, 3, 2)])


def test_duplicates_conflict_only_when_normalised_values_differ(spark):
    pairs = {
        "composition": ({"point_label": "CÔTE "}, {"point_label": "CÔTE"}, False),
        "time": (
            {"sample_time": "2025-11-02 09:30"},
            {"sample_time": "11/02/2025 09:30:00"},
            False,
        ),
        "code": ({"test_code": "061"}, {"test_code": "61.0"}, False),
        "empty": ({"purpose": " "}, {"purpose": None}, False),
        "digits": ({"raw_result": "1.0"}, {"raw_result": "1.00"}, True),
        "zero": ({"longitude": "0"}, {"longitude": "-0"}, True),
        "moved text": ({"point_area": "A"}, {"point_sub_area": "A"}, True),
        "moved number": (
            {"latitude": "1", "longitude": None},
            {"latitude": None, "longitude": "1"},
            True,
        ),
    }
    duplicates = (
        row | {"record_id": name} for name, pair in pairs.items() for row in pair[:2]
    )
    canonical = adapt_api(
        rows.api(spark, *duplicates, {"record_id": None}, {"record_id": None}, {}),
        CleaningRules(),
    )
    conflict_flags = identity.repeated_identities(canonical).select(
        "record_id", "is_conflict"
    )
    assert_rows_equal(conflict_flags, [(name, pair[2]) for name, pair in pairs.items()])
    differences = identity.diff_conflicting_records(canonical).filter(
        "record_id IN ('digits', 'moved text', 'composition')"
    )
    assert_rows_equal(
        differences.drop("source_format"),
        [
            ("digits", "raw_result", 2, 0, "1.0 | 1.00"),
            ("moved text", "point_area", 2, 1, "A | <null>"),
            ("moved text", "point_sub_area", 2, 1, "A | <null>"),
        ],
    )


def test_empty_snapshot_fails_only_no_surviving_rows_gate(spark):
    screened = Snapshot(
        rows.legacy(spark, {}), rows.api(spark), settings=ALL_TESTS_SETTINGS
    ).screened
    labelled = identity.with_payload_digest(screened).selectExpr(
        "*", "'filled' AS snapshot"
    )
    gate_results = identity.evaluate_release_gates(
        labelled, ["filled", "empty"]
    ).collect()
    assert len(gate_results) == 8
    assert [result for result in gate_results if not result.passed] == [
        ("empty", "no_surviving_rows", 1, False)
    ]


def test_workbook_audit_deduplicates_entries_and_fails_on_conflicts(spark):
    workbook = rows.workbook(
        spark,
        ("pH", "a"),
        ("PH ", "a "),
        ("Zinc", "a"),
        ("zinc", "A"),
        (" ", "a"),
        ("Iron", None),
    )
    assert_rows_equal(audit_workbooks(workbook), [("sheet", 6, 2, 2, 4, 1, 0, False)])


def test_cutover_recovery_compares_converted_values(spark, either_route):
    def legacy_row(sample_id, result):
        return {
            "record_id": f"P1-{sample_id}-61",
            "sample_time": "2025-10-13",
            "raw_result": result,
            "raw_unit": "MG/L",
        }

    def api_row(sample_id, result, suffix="61"):
        return {
            "record_id": f"/sample/{sample_id}/observation/{suffix}",
            "raw_result": result,
            "raw_unit": "ug/l",
        }

    legacy_df = rows.legacy(
        spark,
        legacy_row(1, "0.009"),
        legacy_row(1, "0.0090000001"),
        legacy_row(2, "0"),
        legacy_row(3, "1"),
        {},
    )
    api_df = rows.api(
        spark, api_row(1, "9"), api_row(1, "9"), api_row(1, "-9", "b"), api_row(2, "-0")
    )
    result = comparisons.cutover_recovery(
        adapt_legacy(legacy_df), adapt_api(api_df, CleaningRules()), Settings()
    )
    expected = [
        (1, 2, True, True),
        (2, 2, True, False),
        (3, 1, True, True),
        (4, 0, False, False),
    ]
    assert_rows_equal(result.drop("sample_day"), expected)


def test_v1_keeps_undated_rows_and_drops_replicates(spark):
    raw_df = rows.legacy(
        spark,
        {"source_file": "2024_b.csv"},
        {"source_file": "2024.csv", "raw_result": "47"},
        {"source_file": "2019.csv", "sample_time": "?", "point_label": "NA"},
        {"source_file": "2020.csv", "sample_time": None, "point_label": None},
        {"test_name": "Spills", "raw_unit": "no/year"},
        {"test_name": "Padded", "material": rows.RIVER + " "},
    )
    workbook = rows.workbook(
        spark, ("pH", "first"), ("pH", "last "), ("SPILLS", "other")
    )
    snapshot = V1Snapshot(
        raw_df, settings=V1Settings(min_test_count=0), workbook=workbook
    )
    assert_rows_equal(
        snapshot.records.select("row_id", "source_year", "outlier_flag", "category"),
        [
            (2, 2024, True, "last "),
            (3, 2019, False, "last "),
            (5, 2024, False, "uncategorized"),
        ],
    )
