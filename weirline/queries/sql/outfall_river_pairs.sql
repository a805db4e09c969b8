-- uses: station_distances
WITH ammonia AS (
    FROM final_records WHERE test_name = 'Ammoniacal Nitrogen as N' AND lower(unit) = 'mg/l' AND point_code IS NOT NULL
), nearest AS (
    SELECT point_code, first(other_point ORDER BY distance_m, other_point) AS river_point FROM station_distances
    WHERE other_material = 'RIVER / RUNNING SURFACE WATER' AND distance_m <= 2000 GROUP BY 1
)
SELECT e.source_format, e.record_id, e.point_code, e.sampled_at, e.result_value AS effluent_value, river_point,
    r.sampled_at AS river_at, r.result_value AS river_value
FROM ammonia e LEFT JOIN nearest USING (point_code)
LEFT JOIN ammonia r
    ON r.point_code = river_point AND r.sampled_at BETWEEN e.sampled_at AND e.sampled_at + INTERVAL 30 DAY
WHERE e.material = 'FINAL SEWAGE EFFLUENT'
QUALIFY row_number() OVER (PARTITION BY e.source_format, e.record_id ORDER BY r.sampled_at, r.record_id) = 1
