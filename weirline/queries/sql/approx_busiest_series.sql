-- uses: parsed_rows
SELECT point_code, test_name, count(*) AS row_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM parsed_rows WHERE NOT is_later AND point_code <> '' AND test_name <> ''
GROUP BY 1, 2 QUALIFY row_estimate * 500 >= total_rows
