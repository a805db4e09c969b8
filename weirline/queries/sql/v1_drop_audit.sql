-- uses: v1_screen_rows, v1_release_full
SELECT qa_step, count(drop_reason) AS row_count
FROM unnest(['dummy_coordinates', 'non_water_types', 'non_quantitative_units', 'administrative_tests', 'rare_tests',
             'non_numeric_results']) steps(qa_step)
LEFT JOIN v1_screen_rows ON drop_reason = qa_step GROUP BY 1
UNION ALL SELECT 'total_removed', count(drop_reason) FROM v1_screen_rows
UNION ALL SELECT 'raw_rows', count(*) FROM legacy_measurements
UNION ALL SELECT 'final_rows', count(*) FROM v1_release_full
