-- uses: valued_rows
SELECT source_format, row_id, plausibility_flag FROM valued_rows WHERE NOT is_later
