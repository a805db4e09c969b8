-- uses: final_records
WITH RECURSIVE remaining AS (
    SELECT material, test_name, unit, ln(result_value) AS x, 0 AS step FROM final_records
    WHERE NOT plausibility_flag AND qualifier IS NULL AND result_value > 0
        AND test_name IS NOT NULL AND unit IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY material, test_name, unit) >= 20
    UNION ALL
    SELECT material, test_name, unit, x, step + 1 FROM remaining WHERE step < 10
    WINDOW peers AS (PARTITION BY material, test_name, unit)
    QUALIFY abs(x - avg(x) OVER peers) <= 3 * stddev_samp(x) OVER peers + 1e-9
), steps AS (
    SELECT material, test_name, unit, step, count(*) AS n, avg(x) AS m, stddev_samp(x) AS s FROM remaining GROUP BY ALL
)
SELECT material, test_name, unit, max(n) AS row_count, min(n) AS kept_rows, (count(DISTINCT n) - 1)::INT AS rounds,
    arg_max(exp(m), step) AS typical_value, arg_max(exp(m - 3 * s), step) AS low_limit,
    arg_max(exp(m + 3 * s), step) AS high_limit
FROM steps GROUP BY 1, 2, 3
