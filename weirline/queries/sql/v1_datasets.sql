-- The first-generation dataset, once for each way of selecting tests.
-- uses: v1_judged_rows
WITH entries AS (
    FROM test_categories QUALIFY row_number() OVER (PARTITION BY workbook, test_name ORDER BY row_id DESC) = 1
), kept AS (FROM v1_judged_rows WHERE reason IS NULL), selected AS (
    SELECT 'full' AS selection, 'routine' AS workbook, * FROM kept WHERE frequency >= 50
    UNION ALL SELECT 'unfiltered', 'routine', * FROM kept
    UNION ALL SELECT 'electrochemistry', 'routine', * FROM kept
        WHERE source_name IN (SELECT term FROM rule_terms WHERE rule_name = 'electrochemistry_test')
    UNION ALL SELECT 'contaminants', 'reviewed', * FROM kept WHERE source_name IN (
        SELECT test_name FROM entries WHERE workbook = 'reviewed'
            AND category = 'microplastics, nanoplastic, pfas, insecticide, pesticide, or similar')
)
SELECT selection, s.row_id, point_label, material, sampled_at, test_name, result_value, unit, season, source_year,
    outlier_flag, coalesce(category, 'uncategorized') AS category, latitude, longitude
FROM selected s LEFT JOIN entries USING (workbook, test_name)
QUALIFY row_number() OVER (PARTITION BY selection, sampled_at, point_label, material, test_name
                           ORDER BY source_file, s.row_id) = 1
