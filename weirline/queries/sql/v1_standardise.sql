-- uses: v1_judged_rows
SELECT row_id, test_name, result_value, unit FROM v1_judged_rows
