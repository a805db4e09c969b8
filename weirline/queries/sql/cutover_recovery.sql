-- uses: valued_rows
SELECT l.row_id, l.sampled_at::DATE AS sample_day, count(DISTINCT a.record_id) AS api_records,
    count(a.row_id) > 0 AS recovered,
    coalesce(bool_or(lower(a.unit) = lower(l.unit)
                     AND abs(a.result_value - l.result_value) <= 1e-9 * abs(l.result_value)), false) AS same_value
FROM (FROM valued_rows WHERE source_format = 'legacy' AND sampled_at >= '2025-10-13') l
LEFT JOIN (FROM valued_rows WHERE source_format = 'api' AND NOT is_later AND point_code <> '' AND test_code <> '') a
    USING (point_code, sample_id, test_code)
GROUP BY 1, 2
