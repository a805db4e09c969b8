-- uses: v1_screen_rows, v1_release_full, screen_rows, final_records
SELECT coalesce(s1.drop_reason, if(r1.row_id IS NULL, 'duplicate', 'published')) AS v1_outcome,
    coalesce(s2.drop_reason, if(r2.row_id IS NULL, 'duplicate', 'published')) AS v2_outcome, count(*) AS row_count,
    count(r1.row_id + r2.row_id) FILTER (coalesce(r1.unit, '') <> coalesce(r2.unit, '')) AS unit_differs,
    count(*) FILTER (outlier_flag <> plausibility_flag) AS flag_differs
FROM v1_screen_rows s1
JOIN (FROM screen_rows WHERE source_format = 'legacy') s2 ON s2.row_id = s1.row_id
LEFT JOIN v1_release_full r1 ON r1.row_id = s1.row_id
LEFT JOIN (FROM final_records WHERE source_format = 'legacy') r2 ON r2.row_id = s1.row_id
GROUP BY 1, 2
