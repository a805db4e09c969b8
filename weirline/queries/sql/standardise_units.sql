-- uses: valued_rows
SELECT source_format, row_id, test_name, result_value, unit, conversion_code FROM valued_rows WHERE NOT is_later
