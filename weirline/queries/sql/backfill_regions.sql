-- uses: station_register
WITH reported AS (
    SELECT point_code, point_region, nullif(point_area, '') AS point_area, nullif(point_sub_area, '') AS point_sub_area
    FROM parsed_rows WHERE source_format = 'api' AND NOT is_later AND point_region <> ''
    QUALIFY row_number() OVER (PARTITION BY point_code ORDER BY downloaded_at DESC, row_id DESC) = 1
), located AS (
    FROM station_register LEFT JOIN reported USING (point_code) WHERE latitude IS NOT NULL
), nearest AS (
    SELECT a.point_code, b.point_code AS donor_code,
        2 * 6371008.8 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ^ 2 + cos(radians(a.latitude))
            * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2)) AS distance_m
    FROM located a JOIN located b ON a.point_region IS NULL AND b.point_region IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.point_code ORDER BY distance_m, donor_code) = 1
)
SELECT s.point_code, row_count,
    CASE WHEN donor_code IS NOT NULL THEN 'nearest' WHEN point_region IS NOT NULL THEN 'reported' ELSE 'unknown' END
        AS basis,
    point_region, point_area, point_sub_area, donor_code, distance_m
FROM station_register s LEFT JOIN nearest USING (point_code)
LEFT JOIN reported r ON r.point_code = coalesce(donor_code, s.point_code)
