-- uses: v1_release_full
SELECT source_year, count(*) AS row_count FROM v1_release_full GROUP BY 1
