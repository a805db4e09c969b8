-- Every legacy row with its first-generation values, and the first rule it fails when no test filter applies.
-- uses: parsed_rows, grid_to_wgs84
WITH texts AS (
    SELECT row_id, source_file,
        [CASE WHEN text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN text END
         FOR text IN [point_label, material, test_name, raw_unit]] AS cells
    FROM legacy_measurements
), typed AS (
    SELECT row_id, t.source_file, cells[1] AS point_label, cells[2] AS material, cells[3] AS source_name,
        CASE WHEN cells[4] IS NOT NULL THEN p.raw_unit END AS source_unit,
        regexp_replace(translate(source_unit, 'µμ', 'uu'), 'US/CM|Us/cm|us/cm', 'uS/cm', 'g') AS spelt,
        sampled_at, result_value AS value, easting, northing, grid.latitude, grid.longitude
    FROM texts t JOIN (FROM parsed_rows WHERE source_format = 'legacy') p USING (row_id)
    LEFT JOIN grid_to_wgs84 grid USING (easting, northing)
), converted AS (
    SELECT *, replace(source_name, 'Conductivity at 20C', 'Conductivity at 20 C') AS test_name,
        CASE WHEN lower(spelt) = 'ug/l' THEN value / 1e3 WHEN lower(spelt) = 'ng/l' THEN value / 1e6
             WHEN lower(spelt) = 'pg/l' THEN value / 1e9 WHEN lower(spelt) IN ('g/l', 'ms/cm') THEN value * 1e3
             WHEN spelt = 'no/ml' THEN value * 1e2 WHEN spelt = 'no/ul' THEN value * 1e5
             WHEN spelt = 'no/10ul' THEN value * 1e4 ELSE value END AS result_value,
        CASE WHEN lower(spelt) IN ('ug/l', 'ng/l', 'pg/l', 'g/l', 'ppm') THEN 'mg/l'
             WHEN lower(spelt) = 'ms/cm' THEN 'uS/cm' WHEN lower(spelt) = 'ftu' OR spelt = 'ntu' THEN 'NTU'
             WHEN lower(spelt) IN ('g/kg', 'psu', '‰') THEN 'ppt'
             WHEN spelt IN ('no/ml', 'no/ul', 'no/10ul') THEN 'no/100ml' ELSE spelt END AS unit
    FROM typed
), ranges(test_name, low, high) AS (VALUES
    ('Temperature of Water', -5, 45), ('pH', 1, 14), ('Conductivity at 20 C', 0, 80000),
    ('Conductivity at 25 C', 0, 80000), ('Salinity : In Situ', 0, 50), ('Solids, Suspended at 105 C', 0, 50000),
    ('Oxygen, Dissolved, % Saturation', 0, 250), ('Oxygen, Dissolved as O2', 0, 25),
    ('Ammoniacal Nitrogen as N', 0, 1000), ('Turbidity', 0, 10000)
)
SELECT *, count(source_name) OVER (PARTITION BY source_name) AS frequency,
    coalesce(result_value < low OR result_value > high, false) AS outlier_flag,
    CASE WHEN month(sampled_at) IN (12, 1, 2) THEN 'Winter' WHEN month(sampled_at) <= 5 THEN 'Spring'
         WHEN month(sampled_at) <= 8 THEN 'Summer' WHEN month(sampled_at) <= 11 THEN 'Autumn' END AS season,
    coalesce(year(sampled_at), try_cast(regexp_extract(source_file, '^[0-9]{4}') AS INT))::INT AS source_year,
    CASE WHEN easting = 500000 AND northing IN (1, 2, 3, 4, 5, 6, 7, 8) THEN 'dummy_coordinates'
        WHEN NOT EXISTS (FROM rule_terms WHERE rule_name = 'water_type' AND term = material)
            OR EXISTS (FROM rule_terms WHERE rule_name = 'denied_word' AND contains(lower(material), lower(term)))
            THEN 'non_water_types'
        WHEN EXISTS (FROM rule_terms
                     WHERE rule_name = 'non_quantitative_unit' AND term <> 'no/year' AND term = lower(source_unit))
            THEN 'non_quantitative_units'
        WHEN EXISTS (FROM rule_terms
                     WHERE rule_name = 'administrative_fragment' AND contains(lower(source_name), lower(term)))
            THEN 'administrative_tests'
        WHEN value IS NULL THEN 'non_numeric_results' END AS reason
FROM converted LEFT JOIN ranges USING (test_name)
