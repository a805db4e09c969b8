-- uses: canonical_rows
SELECT source_format, row_id, source_file, record_id, sample_id, point_code, point_label, material, sampled_at,
    test_code, test_name, raw_result, result_value, qualifier, raw_unit, unit, unit_status, conversion_code, purpose,
    latitude, longitude, point_region, point_area, point_sub_area, point_status, point_type
FROM canonical_rows WHERE source_format = 'api' AND NOT is_later
