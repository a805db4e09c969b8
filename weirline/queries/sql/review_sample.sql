-- uses: final_records
SELECT source_format, record_id, test_name, row_number() OVER (stratum ORDER BY record_hash)::INT AS draw_no,
    source_file, sampled_at, result_value, qualifier, unit, greatest(count(*) OVER stratum / 20, 1) AS sample_weight
FROM final_records WINDOW stratum AS (PARTITION BY source_format, test_name) QUALIFY draw_no <= 20
