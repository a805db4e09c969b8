-- uses: category_dimension
WITH sizes AS (SELECT workbook, count(*) AS all_rows FROM test_categories GROUP BY 1)
SELECT workbook, all_rows AS row_count,
    (all_rows - coalesce(sum(d.row_count), 0))::BIGINT AS blank_rows,
    count(test_key) AS test_keys,
    coalesce(sum(d.row_count) FILTER (d.row_count > 1), 0)::BIGINT AS duplicate_rows,
    count(*) FILTER (category_count > 1) AS conflicting_keys,
    count(*) FILTER (category = 'microplastics, nanoplastic, pfas, insecticide, pesticide, or similar')
        AS contaminant_keys,
    blank_rows = 0 AND conflicting_keys = 0 AS is_valid
FROM sizes LEFT JOIN category_dimension d USING (workbook) GROUP BY workbook, all_rows
