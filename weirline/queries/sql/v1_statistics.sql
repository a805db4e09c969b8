-- uses: v1_release_full
WITH sheets AS (
    SELECT 'test' AS sheet, category, test_name, unit, count(*) AS row_count, min(result_value) AS min_value,
        max(result_value) AS max_value, avg(result_value) AS mean_value, median(result_value) AS median_value,
        stddev_samp(result_value) AS std_value, quantile_cont(result_value, [0.1, 0.25, 0.75, 0.9]) AS p
    FROM v1_release_full WHERE unit IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'type' AS sheet, material, test_name, count(*) AS row_count, avg(result_value) AS mean_value,
        median(result_value) AS median_value, stddev_samp(result_value) AS std_value
    FROM v1_release_full GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'season' AS sheet, season, test_name, count(*) AS row_count, avg(result_value) AS mean_value,
        median(result_value) AS median_value
    FROM v1_release_full WHERE season IS NOT NULL GROUP BY ALL
)
SELECT sheet, category, material, season, test_name, unit, row_count, min_value, max_value, mean_value, median_value,
    std_value, p[1] AS p10, p[2] AS p25, p[3] AS p75, p[4] AS p90
FROM sheets
