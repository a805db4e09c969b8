-- uses: final_records
WITH results AS (
    SELECT test_name, unit, source_year,
        CASE WHEN qualifier IN ('<', '<=') AND result_value > 0 THEN printf('%.11e', result_value)::DOUBLE END AS bound
    FROM final_records WHERE NOT plausibility_flag AND test_name IS NOT NULL AND unit IS NOT NULL
), years AS (
    SELECT test_name, unit, source_year, count(*) AS row_count, count(bound) AS nondetect_rows,
        first(bound ORDER BY uses DESC, bound DESC) AS usual_limit
    FROM (SELECT *, count(bound) OVER (PARTITION BY test_name, unit, source_year, bound) AS uses FROM results)
    GROUP BY 1, 2, 3 HAVING count(bound) > 0
)
SELECT *, usual_limit / lag(usual_limit) OVER (PARTITION BY test_name, unit ORDER BY source_year) AS limit_ratio
FROM years
