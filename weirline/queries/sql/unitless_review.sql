-- uses: screened_rows
SELECT test_code, test_key,
    if(reason = 'unitless_value_not_allowlisted', 'UNITLESS_REVIEW_REQUIRED', 'EXPLICIT_UNITLESS_ALLOWLIST')
        AS review_status,
    count(*) AS row_count, min(result_value) AS min_value, max(result_value) AS max_value
FROM screened_rows
WHERE source_format = 'api' AND lower(unit) = 'unitless' AND period_reason IS NULL
    AND reason IS DISTINCT FROM 'non_water_types'
GROUP BY 1, 2, 3
