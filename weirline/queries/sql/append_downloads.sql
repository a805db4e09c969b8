-- uses: final_records
SELECT source_format, record_id, source_file, copy_count, point_code, sampled_at, source_year, test_name,
    result_value, unit
FROM final_records
