-- uses: candidate_rows
WITH faulty AS (
    SELECT 'api' AS source_format, source_file FROM api_observations
    WHERE downloaded_at >= '2026-02-01' AND downloaded_at < '2026-04-01'
), remaining AS (
    FROM judged_rows ANTI JOIN faulty USING (source_format, source_file) WHERE NOT is_later
), copies AS (
    SELECT source_format, record_id, count(*) AS copy_count,
        string_agg(DISTINCT source_file, ';' ORDER BY source_file) AS source_files
    FROM remaining GROUP BY 1, 2
)
SELECT source_format, record_id, source_file, copy_count, source_files, point_code, sampled_at, source_year, test_name,
    result_value, qualifier, unit
FROM candidate_rows ANTI JOIN faulty USING (source_format, source_file) JOIN copies USING (source_format, record_id)
WHERE reason IS NULL AND NOT is_later
    AND source_name IN (SELECT test_name FROM remaining WHERE period_reason IS NULL GROUP BY 1 HAVING count(*) >= 50)
QUALIFY row_number() OVER (PARTITION BY source_format, record_id ORDER BY source_file, row_id) = 1
