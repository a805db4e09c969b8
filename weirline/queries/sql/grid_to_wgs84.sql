-- The textbook route: iterate for the footpoint latitude, shift the datum, and iterate for the new latitude.
-- uses: parsed_rows
WITH RECURSIVE positions AS (
    SELECT easting, northing, count(*) AS row_count, 6377563.396e0 AS a, 6356256.909e0 AS b, 0.9996012717e0 AS f0,
        radians(49) AS phi0, (a - b) / (a + b) AS n, 1 - b * b / (a * a) AS e2
    FROM parsed_rows WHERE easting IS NOT NULL AND northing IS NOT NULL GROUP BY easting, northing
), footpoint AS (
    SELECT *, phi0 AS phi, 0 AS step FROM positions
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, phi + (northing + 100000 - b * f0 * (
          (1 + n + 1.25 * n ^ 2 + 1.25 * n ^ 3) * (phi - phi0)
        - (3 * n + 3 * n ^ 2 + 2.625 * n ^ 3) * sin(phi - phi0) * cos(phi + phi0)
        + 1.875 * (n ^ 2 + n ^ 3) * sin(2 * (phi - phi0)) * cos(2 * (phi + phi0))
        - 35 / 24 * n ^ 3 * sin(3 * (phi - phi0)) * cos(3 * (phi + phi0)))) / (a * f0) AS phi)
    FROM footpoint WHERE step < 8
), radii AS (
    SELECT *, a * f0 / sqrt(1 - e2 * sin(phi) ^ 2) AS nu, a * f0 * (1 - e2) / (1 - e2 * sin(phi) ^ 2) ^ 1.5 AS rho,
        tan(phi) AS t, easting - 400000 AS d
    FROM footpoint WHERE step = 8
), airy AS (
    SELECT *,
        phi - t / (2 * rho * nu) * d ^ 2
            + t / (24 * rho * nu ^ 3) * (5 + 3 * t ^ 2 + (nu / rho - 1) * (1 - 9 * t ^ 2)) * d ^ 4
            - t / (720 * rho * nu ^ 5) * (61 + 90 * t ^ 2 + 45 * t ^ 4) * d ^ 6 AS lat,
        radians(-2) + (d / nu - (nu / rho + 2 * t ^ 2) / 6 * (d / nu) ^ 3
            + (5 + 28 * t ^ 2 + 24 * t ^ 4) / 120 * (d / nu) ^ 5
            - (61 + 662 * t ^ 2 + 1320 * t ^ 4 + 720 * t ^ 6) / 5040 * (d / nu) ^ 7) / cos(phi) AS lon
    FROM radii
), cartesian AS (
    SELECT *, a / sqrt(1 - e2 * sin(lat) ^ 2) AS v, v * cos(lat) * cos(lon) AS x, v * cos(lat) * sin(lon) AS y,
        v * (1 - e2) * sin(lat) AS z, radians(1 / 3600) AS arc, 1 - 20.489e-6 AS s
    FROM airy
), shifted AS (
    SELECT easting, northing, row_count,
        446.448 + s * (x - 0.842 * arc * y + 0.247 * arc * z) AS x2,
        -125.157 + s * (0.842 * arc * x + y - 0.150 * arc * z) AS y2,
        542.060 + s * (-0.247 * arc * x + 0.150 * arc * y + z) AS z2,
        1 - (6356752.314245e0 / 6378137) ^ 2 AS w2
    FROM cartesian
), refined AS (
    SELECT *, 1e0 AS lat, 0 AS step FROM shifted
    UNION ALL
    SELECT * REPLACE (step + 1 AS step,
        atan2(z2 + w2 * 6378137 * sin(lat) / sqrt(1 - w2 * sin(lat) ^ 2), sqrt(x2 ^ 2 + y2 ^ 2)) AS lat)
    FROM refined WHERE step < 8
)
SELECT easting, northing, row_count, degrees(lat) AS latitude, degrees(atan2(y2, x2)) AS longitude
FROM refined WHERE step = 8
