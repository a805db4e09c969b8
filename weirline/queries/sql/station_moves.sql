-- uses: final_records
WITH days AS (
    SELECT point_code, sampled_at::DATE AS day, latitude, longitude FROM final_records
    WHERE point_code IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point_code, day ORDER BY sampled_at DESC, record_id DESC) = 1
)
SELECT b.point_code, a.day AS last_seen_before, b.day AS moved_by, b.latitude, b.longitude,
    2 * 6371008.8 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ^ 2 + cos(radians(a.latitude))
        * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2)) AS distance_m
FROM days b ASOF JOIN days a ON b.point_code = a.point_code AND b.day > a.day
WHERE distance_m > 100
