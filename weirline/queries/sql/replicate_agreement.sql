-- uses: series_records
WITH sets AS (
    SELECT test_name, unit, count(*) AS n, var_samp(ln(result_value)) AS variance,
        max(result_value) / min(result_value) AS ratio
    FROM series_records WHERE NOT plausibility_flag AND qualifier IS NULL AND result_value > 0
    GROUP BY point_code, sampled_at, material, test_name, unit HAVING n > 1
)
SELECT test_name, unit, count(*) AS replicate_sets, sum(n)::BIGINT AS row_count,
    count(*) FILTER (ratio > 2) AS discordant_sets, sqrt(sum((n - 1) * variance) / sum(n - 1)) AS log_deviation
FROM sets GROUP BY 1, 2
