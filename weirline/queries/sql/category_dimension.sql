WITH cells AS (
    SELECT workbook,
        translate(replace(lower(trim(regexp_replace(test_name, '[\s\v\x{85}\pZ]+', ' ', 'g'))), 'ß', 'ss'), 'µς', 'μσ')
            AS test_key,
        regexp_replace(category, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS cell
    FROM test_categories
)
SELECT workbook, test_key, CASE WHEN count(DISTINCT cell) = 1 THEN min(cell) END AS category,
    count(*) AS row_count, count(DISTINCT cell) AS category_count
FROM cells WHERE test_key <> '' AND cell <> '' GROUP BY 1, 2
