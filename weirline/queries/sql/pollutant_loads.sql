-- uses: final_records
WITH usable AS (
    FROM final_records WHERE NOT plausibility_flag AND result_value >= 0
        AND point_code IS NOT NULL AND sample_id IS NOT NULL AND test_name IS NOT NULL
), flows AS (
    SELECT point_code, sample_id, sampled_at, material,
        avg(result_value * CASE lower(unit) WHEN 'm3/s' THEN 1000 ELSE 1 END) AS flow
    FROM usable WHERE lower(unit) IN ('l/s', 'm3/s') AND qualifier IS NULL AND result_value > 0 GROUP BY ALL
), concentrations AS (
    SELECT point_code, sample_id, sampled_at, material, test_name, source_year, avg(result_value) AS concentration,
        avg(CASE WHEN qualifier IN ('<', '<=') THEN 0 ELSE result_value END) AS least_concentration
    FROM usable WHERE lower(unit) = 'mg/l' GROUP BY ALL
)
SELECT point_code, test_name, source_year, count(*) AS sample_count, avg(flow) AS mean_flow,
    sum(flow * concentration) / sum(flow) AS weighted_concentration, avg(0.0864 * flow * concentration) AS mean_load,
    avg(0.0864 * flow * least_concentration) AS mean_load_lower
FROM concentrations JOIN flows USING (point_code, sample_id, sampled_at, material) GROUP BY ALL
