-- uses: release_contaminants
SELECT floor(4 * latitude)::INT AS cell_y, floor(4 * longitude)::INT AS cell_x, test_name, unit, count(*) AS row_count,
    count(*) FILTER (detected) AS detect_rows, detect_rows / row_count AS detect_rate,
    max(result_value) FILTER (detected) AS max_detected, max(sampled_at) FILTER (detected) AS last_detected_at
FROM (SELECT *, result_value > 0 AND coalesce(qualifier, '') NOT IN ('<', '<=') AS detected FROM release_contaminants)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3, 4
