-- uses: final_records
SELECT test_name, count(*) AS unit_count, sum(records)::BIGINT AS row_count,
    first(unit ORDER BY records DESC, unit NULLS LAST) AS main_unit,
    100 * max(records) / sum(records) AS main_unit_percent
FROM (SELECT test_name, lower(unit) AS unit, count(*) AS records FROM final_records GROUP BY 1, 2)
GROUP BY 1 HAVING count(*) > 1
