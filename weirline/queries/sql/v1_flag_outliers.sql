-- uses: v1_judged_rows
SELECT row_id, outlier_flag FROM v1_judged_rows
