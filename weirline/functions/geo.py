"""Coordinate conversion from British National Grid to WGS 84, and spherical distance functions.

The formulae come from "A Guide to Coordinate Systems in Great Britain". The datum shift is the seven-parameter
Helmert transformation (EPSG:1314), accurate to about two metres; no correction grid is used.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirline.functions.building import ColumnSteps, total

EARTH_RADIUS_M = 6_371_008.8

# Semi-major and semi-minor axes in metres.
_AIRY_AXES = (6_377_563.396, 6_356_256.909)
_WGS84_AXES = (6_378_137.0, 6_356_752.314245)

# The grid's transverse Mercator projection (EPSG:27700).
_GRID_SCALE_FACTOR = 0.9996012717
_ORIGIN_LATITUDE = math.radians(49)
_ORIGIN_LONGITUDE = math.radians(-2)
_ORIGIN_EASTING = 400_000
_ORIGIN_NORTHING = -100_000

# The series diverge far from the grid, so coordinates outside these bounds are not converted.
_EASTINGS = (-500_000, 1_300_000)
_NORTHINGS = (-500_000, 1_800_000)

# Position-vector Helmert transformation to WGS 84: translation in metres, rotation in radians, and a scale factor.
_HELMERT_TRANSLATION = (446.448, -125.157, 542.060)
_HELMERT_ROTATION = tuple(
    math.radians(seconds / 3600) for seconds in (0.150, 0.247, 0.842)
)
_HELMERT_SCALE = 1 - 20.489e-6


def _footpoint_latitude(northing: Column) -> Column:
    """Return the latitude of this northing on the central meridian, by series inversion of the meridian arc."""
    a, b = _AIRY_AXES
    n = (a - b) / (a + b)
    radius = _GRID_SCALE_FACTOR * a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    forward = (-3 * n / 2 + 9 * n**3 / 16, 15 * n**2 / 16, -35 * n**3 / 48)
    inverse = (3 * n / 2 - 27 * n**3 / 32, 21 * n**2 / 16, 151 * n**3 / 96)
    origin = _ORIGIN_LATITUDE + sum(
        c * math.sin(2 * k * _ORIGIN_LATITUDE) for k, c in enumerate(forward, 1)
    )
    rectifying_lat = (northing - _ORIGIN_NORTHING) / radius + origin
    return rectifying_lat + total(
        F.sin(rectifying_lat * (2 * k)) * c for k, c in enumerate(inverse, 1)
    )


def grid_to_wgs84_steps(easting: Column, northing: Column) -> ColumnSteps:
    """Build the steps that compute `_latitude` and `_longitude` in degrees. Intermediate columns start with `_`."""
    a, b = _AIRY_AXES
    e2 = 1 - (b / a) ** 2
    foot_lat, tan2, w2, u, ratio = map(
        F.col, ("_foot", "_tan2", "_flat", "_u", "_ratio")
    )
    phi, lam, x, y, z, p, q = map(F.col, ("_phi", "_lam", "_x", "_y", "_z", "_p", "_q"))

    in_bounds = easting.between(*_EASTINGS) & northing.between(*_NORTHINGS)
    u2, eta2 = u * u, ratio - 1
    north = 1 / 2 - u2 * (
        (5 + 3 * tan2 + eta2 * (1 - 9 * tan2)) / 24
        - u2 * (61 + tan2 * (90 + 45 * tan2)) / 720
    )
    east_tail = (5 + tan2 * (28 + 24 * tan2)) / 120 - u2 * (
        61 + tan2 * (662 + tan2 * (1320 + 720 * tan2))
    ) / 5040
    east = 1 - u2 * ((ratio + 2 * tan2) / 6 - u2 * east_tail)
    inverse_projection = [
        {"_foot": F.when(in_bounds, _footpoint_latitude(northing))},
        {"_tan2": F.tan(foot_lat) ** 2, "_flat": 1 - e2 * F.sin(foot_lat) ** 2},
        {
            "_u": (easting - _ORIGIN_EASTING) * F.sqrt(w2) / (a * _GRID_SCALE_FACTOR),
            "_ratio": w2 / (1 - e2),
        },
        {
            "_phi": foot_lat - F.sqrt(tan2) * ratio * u2 * north,
            "_lam": u * east * F.sqrt(1 + tan2) + _ORIGIN_LONGITUDE,
        },
    ]

    normal_radius = a / F.sqrt(1 - e2 * F.sin(phi) ** 2)
    xy_radius = normal_radius * F.cos(phi)
    (tx, ty, tz), (rx, ry, rz) = _HELMERT_TRANSLATION, _HELMERT_ROTATION
    datum_shift = [
        {
            "_x": xy_radius * F.cos(lam),
            "_y": xy_radius * F.sin(lam),
            "_z": normal_radius * (1 - e2) * F.sin(phi),
        },
        {
            "_x": tx + _HELMERT_SCALE * (x - rz * y + ry * z),
            "_y": ty + _HELMERT_SCALE * (rz * x + y - rx * z),
            "_z": tz + _HELMERT_SCALE * (rx * y - ry * x + z),
        },
    ]

    # Bowring's closed form, with the sine and cosine of the parametric latitude computed algebraically.
    a, b = _WGS84_AXES
    sine, cosine = z * a / q, p * b / q
    to_geodetic = [
        {
            "_p": F.sqrt(x * x + y * y),
            "_q": F.sqrt(z * z * a**2 + (x * x + y * y) * b**2),
        },
        {
            "_latitude": F.degrees(
                F.atan2(
                    z + (a**2 - b**2) / b * sine**3, p - (a**2 - b**2) / a * cosine**3
                )
            ),
            "_longitude": F.degrees(F.atan2(y, x)),
        },
    ]
    return inverse_projection + datum_shift + to_geodetic


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert a position to Cartesian (x, y, z) in metres, avoiding special cases at the poles and the date line."""
    phi = F.radians(latitude)
    lam = F.radians(longitude)
    xy_radius = F.cos(phi) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lam)).alias("x"),
        (xy_radius * F.sin(lam)).alias("y"),
        (F.sin(phi) * EARTH_RADIUS_M).alias("z"),
    )


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points on the sphere. It is monotonic in great-circle distance."""
    return F.sqrt(total((a[axis] - b[axis]) ** 2 for axis in "xyz"))


def arc_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def great_circle_distance(a: Column, b: Column) -> Column:
    """Return the great-circle distance in metres between two Cartesian points on the sphere."""
    return F.asin(F.least(chord_distance(a, b) / (2 * EARTH_RADIUS_M), F.lit(1.0))) * (
        2 * EARTH_RADIUS_M
    )
