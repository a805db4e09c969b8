-- The judged rows with the values they would be published with. `source_name` is the test name before respelling.
-- uses: judged_rows, grid_to_wgs84, category_dimension
WITH scales(source, factor, target, code) AS (VALUES
    ('ug/l', 1e-3, 'mg/l', 'UG_L_TO_MG_L_DIV_1000'), ('ng/l', 1e-6, 'mg/l', 'NG_L_TO_MG_L_DIV_1000000'),
    ('pg/l', 1e-9, 'mg/l', 'PG_L_TO_MG_L_DIV_1000000000'), ('g/l', 1e3, 'mg/l', 'G_L_TO_MG_L_MUL_1000'),
    ('ms/cm', 1e3, 'uS/cm', 'MS_CM_TO_US_CM_MUL_1000'), ('us/cm', 1e0, 'uS/cm', NULL),
    ('no/ml', 1e2, 'no/100ml', 'NO_ML_TO_NO_100ML_MUL_100'), ('no/ul', 1e5, 'no/100ml', 'NO_UL_TO_NO_100ML_MUL_100000'),
    ('no/10ul', 1e4, 'no/100ml', 'NO_10UL_TO_NO_100ML_MUL_10000')
), limits(limited_test, limited_unit, low, high) AS (VALUES
    ('Temperature of Water', 'cel', -5, 50), ('pH', 'phunits', 1, 14),
    ('Conductivity at 20 C', 'us/cm', 0, NULL), ('Conductivity at 25 C', 'us/cm', 0, NULL),
    ('Conductivity : In Situ', 'us/cm', 0, NULL), ('Conductivity: In Situ', 'us/cm', 0, NULL)
), converted AS (
    SELECT r.* REPLACE (
            replace(test_name, 'Conductivity at 20C', 'Conductivity at 20 C') AS test_name,
            result_value * coalesce(factor, 1) AS result_value,
            coalesce(target, translate(unit, 'µμ', 'uu')) AS unit,
            coalesce(code, conversion_code) AS conversion_code,
            coalesce(grid.latitude, CASE WHEN abs(r.latitude) <= 90 THEN r.latitude END) AS latitude,
            coalesce(grid.longitude, CASE WHEN abs(r.longitude) <= 180 THEN r.longitude END) AS longitude),
        r.test_name AS source_name
    FROM judged_rows r
    LEFT JOIN scales ON source = lower(translate(unit, 'µμ', 'uu'))
    LEFT JOIN grid_to_wgs84 grid ON grid.easting = r.easting AND grid.northing = r.northing
)
SELECT c.*, year(sampled_at)::INT AS source_year,
    CASE WHEN month(sampled_at) IN (12, 1, 2) THEN 'Winter' WHEN month(sampled_at) <= 5 THEN 'Spring'
         WHEN month(sampled_at) <= 8 THEN 'Summer' WHEN month(sampled_at) <= 11 THEN 'Autumn' END AS season,
    coalesce(result_value < low AND coalesce(qualifier, '') IN ('', '=', '<', '<=')
          OR result_value > high AND coalesce(qualifier, '') IN ('', '=', '>', '>=')
          OR result_value = low AND qualifier = '<' OR result_value = high AND qualifier = '>', false)
        AS plausibility_flag,
    coalesce(routine.category, 'uncategorized') AS category, reviewed.category AS reviewed_category
FROM converted c
LEFT JOIN limits ON limited_test = test_name AND limited_unit = lower(unit)
LEFT JOIN (FROM category_dimension WHERE workbook = 'routine') routine ON routine.test_key = c.test_key
LEFT JOIN (FROM category_dimension WHERE workbook = 'reviewed') reviewed ON reviewed.test_key = c.test_key
