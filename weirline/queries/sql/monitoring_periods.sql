-- uses: final_records
WITH days AS (
    SELECT point_code, test_name, sampled_at::DATE AS day, count(*) AS records
    FROM final_records WHERE point_code IS NOT NULL AND test_name IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY point_code, test_name ORDER BY day) AS gap FROM days
), periods AS (
    SELECT *, max(day) FILTER (gap IS NULL OR gap > 365) OVER (PARTITION BY point_code, test_name ORDER BY day)
        AS first_day
    FROM gaps
)
SELECT point_code, test_name, first_day, max(day) AS last_day, count(*) AS day_count, sum(records)::BIGINT AS row_count,
    (max(gap) FILTER (day = first_day))::INT AS gap_days
FROM periods GROUP BY 1, 2, 3
