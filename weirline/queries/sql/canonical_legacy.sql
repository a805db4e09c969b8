-- uses: canonical_rows
SELECT source_format, row_id, source_file, record_id, sample_id, point_code, point_label, material, sampled_at,
    test_code, test_name, raw_result, result_value, qualifier, raw_unit, unit, unit_status, conversion_code, purpose,
    easting, northing, point_uri, test_label, interpretation, is_compliance
FROM canonical_rows WHERE source_format = 'legacy'
