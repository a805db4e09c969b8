-- uses: v1_release_full
SELECT field_name,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, field_value NULLS LAST)::INT AS place,
    field_value, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS percent_of_rows
FROM v1_release_full UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (material, test_name, unit))
GROUP BY field_name, field_value
QUALIFY place <= CASE field_name WHEN 'material' THEN 15 WHEN 'test_name' THEN 20 ELSE 25 END
