-- uses: judged_rows
SELECT DISTINCT test_name, frequency AS row_count, frequency >= 50 AS is_kept FROM judged_rows WHERE frequency > 0
