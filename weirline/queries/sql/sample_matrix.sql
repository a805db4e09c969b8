-- uses: final_records
SELECT point_code, sample_id, sampled_at, material, count(*) AS row_count,
    avg(result_value) FILTER (measure = 'pH|phunits') AS ph,
    avg(result_value) FILTER (measure = 'Temperature of Water|cel') AS temperature,
    avg(result_value) FILTER (measure = 'Conductivity at 25 C|us/cm') AS conductivity,
    avg(result_value) FILTER (measure = 'Oxygen, Dissolved as O2|mg/l') AS oxygen,
    avg(result_value) FILTER (measure = 'Ammoniacal Nitrogen as N|mg/l') AS ammonia,
    avg(result_value) FILTER (measure = 'Nitrate as N|mg/l') AS nitrate,
    avg(result_value) FILTER (measure = 'Chloride|mg/l') AS chloride,
    avg(result_value) FILTER (measure = 'Calcium|mg/l') AS calcium
FROM (SELECT *, CASE WHEN NOT plausibility_flag THEN test_name || '|' || lower(unit) END AS measure FROM final_records)
WHERE point_code IS NOT NULL AND sample_id IS NOT NULL GROUP BY 1, 2, 3, 4
