-- uses: screened_rows
SELECT source_format, row_id, drop_reason FROM screened_rows
