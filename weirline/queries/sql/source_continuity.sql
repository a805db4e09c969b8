-- uses: final_records
WITH levels AS (
    SELECT test_name, unit, point_code, material, month(sampled_at) AS month, source_format, source_year,
        avg(ln(result_value)) AS level
    FROM final_records WHERE NOT plausibility_flag AND point_code IS NOT NULL AND qualifier IS NULL AND result_value > 0
    GROUP BY ALL
), cells AS (
    SELECT test_name, unit, arg_min(level, source_year) FILTER (source_format = 'api')
        - arg_max(level, source_year) FILTER (source_format = 'legacy') AS shift
    FROM levels GROUP BY test_name, unit, point_code, material, month
), shifts AS (
    SELECT test_name, unit, count(shift) AS paired_cells, exp(median(shift)) AS level_ratio FROM cells GROUP BY ALL
), counts AS (
    SELECT test_name, unit, count(*) FILTER (source_format = 'legacy') AS legacy_rows,
        count(*) FILTER (source_format = 'api') AS api_rows
    FROM final_records GROUP BY ALL
)
SELECT c.*, coalesce(paired_cells, 0) AS paired_cells, level_ratio
FROM counts c LEFT JOIN shifts s ON c.test_name IS NOT DISTINCT FROM s.test_name AND c.unit IS NOT DISTINCT FROM s.unit
