-- uses: v1_judged_rows
SELECT row_id,
    CASE WHEN coalesce(reason, 'non_numeric_results') = 'non_numeric_results' AND frequency < 50
         THEN 'rare_tests' ELSE reason END AS drop_reason,
    sampled_at, season, source_year
FROM v1_judged_rows
