-- The rows of the frozen snapshot with their fate in full mode.
-- uses: judged_rows
SELECT *, CASE WHEN coalesce(reason, 'non_numeric_results') = 'non_numeric_results' AND frequency < 50
               THEN 'test_filter' ELSE reason END AS drop_reason
FROM judged_rows WHERE NOT is_later
