-- The valued rows that have an id, with empty text as null.
-- uses: valued_rows
SELECT * REPLACE (
    nullif(point_code, '') AS point_code, nullif(point_label, '') AS point_label, nullif(test_code, '') AS test_code,
    nullif(test_name, '') AS test_name, nullif(qualifier, '') AS qualifier, nullif(unit, '') AS unit,
    nullif(point_region, '') AS point_region)
FROM valued_rows WHERE record_id <> ''
