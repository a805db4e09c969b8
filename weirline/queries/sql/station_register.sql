-- uses: final_records
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY point_code, material) AS material_rows,
        latitude IS NOT NULL AND longitude IS NOT NULL AS located
    FROM final_records WHERE point_code IS NOT NULL
)
SELECT point_code,
    last(point_label ORDER BY sampled_at, record_id) FILTER (point_label IS NOT NULL) AS point_label,
    last(latitude ORDER BY sampled_at, record_id) FILTER (located) AS latitude,
    last(longitude ORDER BY sampled_at, record_id) FILTER (located) AS longitude,
    first(material ORDER BY material_rows DESC, material) AS main_material,
    min(sampled_at) AS first_at, max(sampled_at) AS last_at, count(*) AS row_count,
    count(DISTINCT sampled_at::DATE) AS day_count, count(DISTINCT test_name) AS test_count
FROM counted GROUP BY 1
