-- uses: final_records
WITH measured AS (
    SELECT point_code, source_year, result_value, CASE
        WHEN test_name = 'Ammoniacal Nitrogen as N' AND lower(unit) = 'mg/l' THEN 'ammonia'
        WHEN test_name = 'BOD : 5 Day ATU' AND lower(unit) = 'mg/l' THEN 'bod'
        WHEN test_name = 'Oxygen, Dissolved, % Saturation' AND unit = '%' THEN 'oxygen' END AS measure
    FROM final_records
    WHERE material = 'RIVER / RUNNING SURFACE WATER' AND point_code IS NOT NULL AND measure IS NOT NULL
), periods AS (
    SELECT y.point_code, y.source_year,
        count(*) FILTER (measure = 'ammonia') AS ammonia_rows, count(*) FILTER (measure = 'bod') AS bod_rows,
        count(*) FILTER (measure = 'oxygen') AS oxygen_rows,
        if(ammonia_rows >= 4, quantile_cont(result_value, 0.9) FILTER (measure = 'ammonia'), NULL) AS ammonia_p90,
        if(bod_rows >= 4, quantile_cont(result_value, 0.9) FILTER (measure = 'bod'), NULL) AS bod_p90,
        if(oxygen_rows >= 4, quantile_cont(result_value, 0.1) FILTER (measure = 'oxygen'), NULL) AS oxygen_p10
    FROM (SELECT DISTINCT point_code, source_year FROM measured) y
    JOIN measured m ON m.point_code = y.point_code AND y.source_year - m.source_year BETWEEN 0 AND 2
    GROUP BY 1, 2
), limits(grade, ammonia, bod, oxygen) AS (VALUES
    ('A', 0.25, 2.5, 80), ('B', 0.6, 4, 70), ('C', 1.3, 6, 60), ('D', 2.5, 8, 50), ('E', 9, 15, 20)
), graded AS (
    SELECT *, CASE WHEN ammonia_p90 + bod_p90 + oxygen_p10 IS NOT NULL THEN (
        SELECT coalesce(min(grade), 'F') FROM limits
        WHERE ammonia_p90 <= ammonia + 1e-9 AND bod_p90 <= bod + 1e-9 AND oxygen_p10 >= oxygen - 1e-9) END AS grade
    FROM periods
)
SELECT *, lag(grade IGNORE NULLS) OVER (PARTITION BY point_code ORDER BY source_year) AS previous_grade FROM graded
