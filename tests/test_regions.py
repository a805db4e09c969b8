"""Tests for reported and backfilled regions, using synthetic points along a meridian."""

import math
from datetime import datetime

from tests import rows
from tests.comparing import assert_rows_equal
from weirline.analysis.regions import backfill_regions, with_regions
from weirline.analysis.stations import build_station_register
from weirline.functions.geo import EARTH_RADIUS_M
from weirline.scaling.execution import materialise

METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def _make_records(spark, latitudes: dict):
    return rows.records(
        spark,
        (
            {"point_code": code, "latitude": lat, "longitude": 0.0}
            for code, lat in latitudes.items()
        ),
    )


def test_backfills_region_from_nearest_reported_point_at_any_distance(
    spark, either_route
):
    latitudes = {
        "A": 0.25,
        "B": -0.25,
        "C": None,
        "tie": 0.0,
        "twin": -0.25,
        "far": -80.0,
        "lost": None,
        None: 0.0,
    }
    api_df = rows.api(
        spark,
        {
            "point_code": " A\xa0",
            "point_region": " North ",
            "point_area": " ",
            "downloaded_at": datetime(2026, 2, 1),
        },
        {"point_code": "A", "point_region": "Older", "point_area": "Older"},
        {
            "point_code": "A",
            "point_region": "\t",
            "point_area": "Unused",
            "downloaded_at": datetime(2026, 3, 1),
        },
        {"point_code": "B", "point_region": "Earlier row"},
        {
            "point_code": "B",
            "point_region": "South",
            "point_area": "Vale",
            "point_sub_area": "Ford",
        },
        {"point_code": "C", "point_region": "Unplaced"},
        {"point_code": "TIE", "point_region": "Not in the register"},
    )
    records_df = _make_records(spark, latitudes)
    regions_df = materialise(
        backfill_regions(build_station_register(records_df), api_df)
    )
    expected = [
        ("A", 1, "reported", "North", None, None, None, None),
        ("B", 1, "reported", "South", "Vale", "Ford", None, None),
        ("C", 1, "reported", "Unplaced", None, None, None, None),
        ("tie", 1, "nearest", "North", None, None, "A", METRES_PER_DEGREE / 4),
        ("twin", 1, "nearest", "South", "Vale", "Ford", "B", 0.0),
        ("far", 1, "nearest", "South", "Vale", "Ford", "B", 79.75 * METRES_PER_DEGREE),
        ("lost", 1, "unknown", None, None, None, None, None),
    ]
    assert_rows_equal(regions_df, expected)
    assert_rows_equal(
        with_regions(records_df, regions_df).select(
            "point_code", "basis", "point_region", "point_area", "point_sub_area"
        ),
        [(None,) * 5, *((row[0], *row[2:6]) for row in expected)],
    )


def test_distant_point_matches_nearest_donor_in_dense_cluster(spark):
    donor_latitudes = {f"D{n:03}": 50 + n / 50 for n in range(150)}
    api_df = rows.api(
        spark, *({"point_code": code, "point_region": code} for code in donor_latitudes)
    )
    stations_df = build_station_register(
        _make_records(spark, donor_latitudes | {"south": -40.0, "north": 70.0})
    )
    backfilled_df = backfill_regions(stations_df, api_df).filter("basis = 'nearest'")
    expected = [
        ("south", "D000", 90 * METRES_PER_DEGREE),
        ("north", "D149", 17.02 * METRES_PER_DEGREE),
    ]
    assert_rows_equal(
        backfilled_df.select("point_code", "point_region", "distance_m"), expected
    )


def test_regions_are_unknown_when_none_are_reported(spark):
    regions_df = backfill_regions(
        build_station_register(_make_records(spark, {"A": 1.0})), rows.api(spark)
    )
    assert_rows_equal(regions_df, [("A", 1, "unknown", None, None, None, None, None)])
