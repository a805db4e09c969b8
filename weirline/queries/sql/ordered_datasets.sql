-- The public columns of each selection of tests, numbered in published order.
-- uses: chosen_records
SELECT selection,
    row_number() OVER (PARTITION BY selection ORDER BY sampled_at, point_code NULLS LAST, sample_id NULLS LAST,
                       test_code NULLS LAST, source_format, record_id) AS file_position,
    point_label, material, sampled_at, test_name, result_value, qualifier, unit, season, source_year,
    latitude, longitude, plausibility_flag, category
FROM chosen_records
