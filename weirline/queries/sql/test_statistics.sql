-- uses: final_records
SELECT test_name, unit, count(*) AS row_count, min(result_value) AS min_value, max(result_value) AS max_value,
    avg(result_value) AS mean_value, median(result_value) AS median_value, stddev_samp(result_value) AS std_value,
    quantile_cont(result_value, 0.1) AS p10, quantile_cont(result_value, 0.25) AS p25,
    quantile_cont(result_value, 0.75) AS p75, quantile_cont(result_value, 0.9) AS p90
FROM final_records GROUP BY 1, 2
