-- uses: series_records
WITH yearly AS (
    SELECT point_code, test_name, unit, source_year, median(result_value) AS level
    FROM series_records WHERE NOT plausibility_flag GROUP BY ALL
), changes AS (
    SELECT point_code, test_name, unit, a.source_year AS earlier, b.source_year AS later,
        if(abs(b.level - a.level) <= 1e-9 * greatest(abs(a.level), abs(b.level)), 0, b.level - a.level) AS change
    FROM yearly a JOIN yearly b USING (point_code, test_name, unit) WHERE a.source_year < b.source_year
)
SELECT point_code, test_name, unit, count(DISTINCT later) + 1 AS year_count, min(earlier) AS first_year,
    max(later) AS last_year, sum(sign(change))::BIGINT AS kendall_s, median(change / (later - earlier)) AS sen_slope
FROM changes GROUP BY 1, 2, 3 HAVING year_count >= 5
