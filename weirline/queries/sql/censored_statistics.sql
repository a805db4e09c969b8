-- uses: final_records
WITH results AS (
    SELECT test_name, unit, printf('%.11e', result_value)::DOUBLE AS v, coalesce(qualifier, '=') = '=' AS detected
    FROM final_records
    WHERE NOT plausibility_flag AND result_value > 0 AND test_name IS NOT NULL AND unit IS NOT NULL
        AND coalesce(qualifier, '=') IN ('=', '<', '<=')
), risks AS (
    SELECT test_name, unit, v, count(*) FILTER (detected) AS d,
        sum(count(*)) OVER (PARTITION BY test_name, unit ORDER BY v) AS n
    FROM results GROUP BY 1, 2, 3
), distribution AS (
    SELECT *, coalesce(product(1 - d / n) OVER (PARTITION BY test_name, unit ORDER BY v
                                                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS f
    FROM risks WHERE d > 0
), masses AS (
    SELECT *, f - lag(f, 1, 0) OVER (PARTITION BY test_name, unit ORDER BY v) AS mass FROM distribution
)
SELECT test_name, unit, count(*) FILTER (detected) AS detect_rows, count(*) FILTER (NOT detected) AS nondetect_rows,
    avg(if(detected, v, 0)) AS mean_lower, avg(v) AS mean_upper, any_value(mean) AS km_mean
FROM results LEFT JOIN (SELECT test_name, unit, sum(v * mass) AS mean FROM masses GROUP BY ALL) USING (test_name, unit)
GROUP BY 1, 2
