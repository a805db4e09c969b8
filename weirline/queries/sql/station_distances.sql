-- The haversine distance between registered points that lie within about two kilometres in latitude.
-- uses: station_register
SELECT a.point_code, b.point_code AS other_point, b.main_material AS other_material,
    2 * 6371008.8 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ^ 2 + cos(radians(a.latitude))
        * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2)) AS distance_m
FROM station_register a JOIN station_register b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
WHERE a.point_code <> b.point_code
