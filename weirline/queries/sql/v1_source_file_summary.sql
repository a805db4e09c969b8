-- uses: v1_screen_rows
SELECT source_file, count(*) AS raw_rows, count(*) - count(drop_reason) AS clean_rows,
    100 * clean_rows / raw_rows AS kept_percent
FROM v1_screen_rows JOIN legacy_measurements USING (row_id) GROUP BY 1
