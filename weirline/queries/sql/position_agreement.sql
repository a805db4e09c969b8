-- uses: final_records
WITH latest AS (
    FROM final_records WHERE point_code IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point_code, source_format ORDER BY sampled_at DESC, record_id DESC) = 1
)
SELECT point_code, l.sampled_at AS legacy_at, a.sampled_at AS api_at,
    2 * 6371008.8 * asin(sqrt(sin(radians(a.latitude - l.latitude) / 2) ^ 2 + cos(radians(a.latitude))
        * cos(radians(l.latitude)) * sin(radians(a.longitude - l.longitude) / 2) ^ 2)) AS distance_m,
    distance_m > 100 AS has_moved,
    coalesce(nfc_normalize(l.point_label) = nfc_normalize(a.point_label), false) AS same_label
FROM (FROM latest WHERE source_format = 'legacy') l JOIN (FROM latest WHERE source_format = 'api') a USING (point_code)
