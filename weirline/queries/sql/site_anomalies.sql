-- uses: series_records
WITH centred AS (
    SELECT *, ln(result_value) AS x, median(ln(result_value)) OVER (PARTITION BY point_code, test_name, unit) AS m
    FROM series_records WHERE qualifier IS NULL AND result_value > 0
    QUALIFY count(*) OVER (PARTITION BY point_code, test_name, unit) >= 10
), scaled AS (
    SELECT *, 1.4826 * median(abs(x - m)) OVER (PARTITION BY point_code, test_name, unit) AS s FROM centred
)
SELECT source_format, record_id, point_code, test_name, unit, sampled_at, result_value, exp(m) AS usual_value,
    (x - m) / s AS robust_score
FROM scaled WHERE s >= 1e-9 AND abs(robust_score) > 5
