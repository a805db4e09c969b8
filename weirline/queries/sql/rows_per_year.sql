-- uses: final_records
SELECT source_year, count(*) AS row_count FROM final_records GROUP BY 1
