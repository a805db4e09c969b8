-- uses: chosen_records
WITH rebuilt_rows AS (
    FROM candidate_rows WHERE reason IS NULL AND NOT is_later AND source_year IN (2012, 2024, 2025)
    QUALIFY row_number() OVER (PARTITION BY source_format, record_id ORDER BY source_file, row_id) = 1
)
SELECT source_year, source_year IN (2012, 2024, 2025) AS rebuilt, count(*) AS row_count,
    count(DISTINCT test_name) AS test_count, count(*) FILTER (plausibility_flag) AS flagged_rows
FROM (FROM rebuilt_rows UNION ALL BY NAME
      FROM chosen_records WHERE selection = 'full' AND source_year NOT IN (2012, 2024, 2025))
GROUP BY 1
