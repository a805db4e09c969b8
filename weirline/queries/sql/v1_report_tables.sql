-- uses: v1_statistics, v1_rows_per_year, v1_outlier_summary, v1_drop_audit, v1_quality_overview
-- uses: v1_source_file_summary, v1_top_values, v1_rows_per_category
SELECT 'dataset' AS table_name, count(*) AS row_count FROM v1_release_full
UNION ALL SELECT 'test_statistics', count(*) FROM v1_statistics WHERE sheet = 'test'
UNION ALL SELECT 'type_statistics', count(*) FROM v1_statistics WHERE sheet = 'type'
UNION ALL SELECT 'season_statistics', count(*) FROM v1_statistics WHERE sheet = 'season'
UNION ALL SELECT 'rows_per_year', count(*) FROM v1_rows_per_year
UNION ALL SELECT 'outlier_summary', count(*) FROM v1_outlier_summary
UNION ALL SELECT 'drop_audit', count(*) FROM v1_drop_audit
UNION ALL SELECT 'quality_overview', count(*) FROM v1_quality_overview
UNION ALL SELECT 'source_file_summary', count(*) FROM v1_source_file_summary
UNION ALL SELECT 'top_values', count(*) FROM v1_top_values
UNION ALL SELECT 'rows_per_category', count(*) FROM v1_rows_per_category
