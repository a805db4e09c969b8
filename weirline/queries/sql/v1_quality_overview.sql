-- uses: v1_release_full
SELECT count(*) AS final_rows, count(DISTINCT point_label) AS point_count, count(DISTINCT test_name) AS test_count,
    count(DISTINCT material) AS material_count, count(DISTINCT unit) AS unit_count,
    count(DISTINCT source_year) AS year_count, count(DISTINCT category) AS category_count,
    min(sampled_at)::DATE AS first_day, max(sampled_at)::DATE AS last_day,
    count(*) - count(sampled_at) AS undated_rows, count(*) FILTER (outlier_flag) AS outlier_rows,
    100 * count(latitude) / nullif(final_rows, 0) AS located_percent,
    100 * outlier_rows / nullif(final_rows, 0) AS outlier_percent,
    undated_rows = 0 AS dates_pass, outlier_percent < 5 AS outliers_pass
FROM v1_release_full
