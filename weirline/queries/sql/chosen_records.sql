-- The first kept copy of each record of the frozen snapshot, once for each way of selecting tests.
-- uses: candidate_rows
WITH kept AS (FROM candidate_rows WHERE reason IS NULL AND NOT is_later), selected AS (
    SELECT 'unfiltered' AS selection, * FROM kept
    UNION ALL SELECT 'full', * FROM kept WHERE frequency >= 50
    UNION ALL SELECT 'electrochemistry', * FROM kept
        WHERE source_name IN (SELECT term FROM rule_terms WHERE rule_name = 'electrochemistry_test')
    UNION ALL SELECT 'contaminants', * REPLACE (reviewed_category AS category) FROM kept
        WHERE reviewed_category = 'microplastics, nanoplastic, pfas, insecticide, pesticide, or similar'
)
SELECT * FROM selected
QUALIFY row_number() OVER (PARTITION BY selection, source_format, record_id ORDER BY source_file, row_id) = 1
