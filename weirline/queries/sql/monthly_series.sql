-- uses: series_records
WITH observed AS (
    SELECT point_code, material, test_name, unit, date_trunc('month', sampled_at)::DATE AS month_start,
        count(*) AS row_count, avg(result_value) AS level
    FROM series_records WHERE NOT plausibility_flag GROUP BY ALL
), spans AS (
    SELECT *, date_diff('month', month_start, lead(month_start) OVER series) AS months, lead(level) OVER series AS next
    FROM observed WINDOW series AS (PARTITION BY point_code, material, test_name, unit ORDER BY month_start)
), steps AS (
    SELECT *, if(step = 0, level, level + (next - level) * step / months) AS value
    FROM spans JOIN range(3) s(step) ON step = 0 OR step < months AND months <= 3
)
SELECT point_code, material, test_name, unit, (month_start + to_months(step::INT))::DATE AS month_start,
    if(step = 0, row_count, 0) AS row_count, if(abs(value) <= 1e-12, 0, value) AS monthly_value, step > 0 AS is_filled
FROM steps
