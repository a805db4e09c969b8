-- uses: parsed_rows
WITH RECURSIVE pairs AS (
    SELECT test_code, test_key, count(*) AS row_count FROM parsed_rows
    WHERE NOT is_later AND test_code <> '' AND test_name <> '' GROUP BY ALL
), reached(test_key, member) AS (
    SELECT test_key, test_key FROM pairs
    UNION
    SELECT r.test_key, b.test_key FROM reached r JOIN pairs a ON a.test_key = member JOIN pairs b USING (test_code)
)
SELECT test_code, test_key, row_count, family_key,
    count(DISTINCT test_code) OVER (PARTITION BY family_key) AS family_codes,
    count(DISTINCT test_key) OVER (PARTITION BY family_key) AS family_names
FROM pairs JOIN (SELECT test_key, min(member) AS family_key FROM reached GROUP BY 1) USING (test_key)
