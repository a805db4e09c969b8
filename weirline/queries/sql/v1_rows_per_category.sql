-- uses: v1_release_full
SELECT category, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS percent_of_rows
FROM v1_release_full GROUP BY 1
