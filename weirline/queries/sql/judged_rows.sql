-- The canonical rows with the first rule they fail when no test filter applies, and their test's frequency.
-- uses: canonical_rows
WITH allowed AS (
    SELECT regexp_replace(regexp_replace(trim(test_code), '\.0$', ''), '^0+([0-9]+)$', '\1') AS code,
        lower(trim(regexp_replace(test_name, '[\s\pZ]+', ' ', 'g'))) AS key
    FROM unitless_allowlist
), dated AS (
    SELECT *, CASE
        WHEN source_format = 'legacy' AND sampled_at >= '2025-10-13' THEN 'legacy_rows_excluded_at_cutover'
        WHEN source_format = 'api' AND sampled_at < '2025-10-13' THEN 'api_rows_before_cutover'
        WHEN sampled_at IS NULL THEN 'invalid_dates'
        WHEN year(sampled_at) NOT BETWEEN 2000 AND 2026 THEN 'outside_requested_year' END AS period_reason
    FROM canonical_rows
)
SELECT *,
    count(test_name) FILTER (period_reason IS NULL AND NOT is_later) OVER (PARTITION BY test_name) AS frequency,
    count(test_name) FILTER (period_reason IS NULL) OVER (PARTITION BY test_name) AS refreshed_frequency,
    CASE WHEN period_reason IS NOT NULL THEN period_reason
        WHEN easting = 500000 AND northing IN (1, 2, 3, 4, 5, 6, 7, 8) THEN 'dummy_coordinates'
        WHEN NOT EXISTS (FROM rule_terms WHERE rule_name = 'water_type' AND term = material)
            OR EXISTS (FROM rule_terms WHERE rule_name = 'denied_word' AND contains(lower(material), lower(term)))
            THEN 'non_water_types'
        WHEN source_format = 'api' AND lower(unit) = 'unitless'
            AND NOT EXISTS (FROM allowed WHERE code = test_code AND key = test_key)
            THEN 'unitless_value_not_allowlisted'
        WHEN EXISTS (FROM rule_terms WHERE rule_name = 'non_quantitative_unit' AND term = lower(unit))
            THEN 'non_quantitative_units'
        WHEN EXISTS (FROM rule_terms
                     WHERE rule_name = 'administrative_fragment' AND contains(lower(test_name), lower(term)))
            THEN 'administrative_tests'
        WHEN result_value IS NULL THEN 'non_numeric_results' END AS reason
FROM dated
