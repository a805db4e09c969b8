-- uses: v1_release_full
SELECT test_name, material, count(*) AS row_count, min(result_value) AS min_value, max(result_value) AS max_value
FROM v1_release_full WHERE outlier_flag GROUP BY 1, 2
