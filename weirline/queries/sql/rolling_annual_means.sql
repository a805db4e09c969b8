-- uses: series_records
SELECT DISTINCT ON (point_code, test_name, unit, sample_day)
    point_code, test_name, unit, sampled_at::DATE AS sample_day,
    count(*) OVER trailing_year AS row_count, avg(result_value) OVER trailing_year AS mean_value,
    max(result_value) OVER trailing_year AS max_value
FROM series_records WHERE NOT plausibility_flag
WINDOW trailing_year AS (PARTITION BY point_code, test_name, unit ORDER BY sampled_at::DATE
                         RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW)
