-- uses: series_records
WITH levels AS (
    SELECT point_code, sample_id, sampled_at, test_name, unit, avg(ln(result_value)) AS level FROM series_records
    WHERE NOT plausibility_flag AND qualifier IS NULL AND result_value > 0 AND sample_id IS NOT NULL GROUP BY ALL
)
SELECT a.test_name AS test_a, a.unit AS unit_a, b.test_name AS test_b, b.unit AS unit_b, count(*) AS sample_count,
    CASE WHEN least(max(a.level) - min(a.level), max(b.level) - min(b.level)) >= 1e-9
         THEN corr(a.level, b.level) END AS correlation
FROM levels a JOIN levels b USING (point_code, sample_id, sampled_at)
WHERE (a.test_name, a.unit) < (b.test_name, b.unit) GROUP BY 1, 2, 3, 4 HAVING count(*) >= 30
