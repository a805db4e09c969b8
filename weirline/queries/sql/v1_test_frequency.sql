-- uses: v1_judged_rows
SELECT DISTINCT source_name AS test_name, frequency AS row_count, frequency >= 50 AS is_kept
FROM v1_judged_rows WHERE frequency > 0
