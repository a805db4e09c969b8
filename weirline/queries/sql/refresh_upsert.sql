-- uses: candidate_rows
SELECT record_id, source_file, downloaded_at, point_code, material, sampled_at, source_year, test_name, result_value,
    qualifier, unit, plausibility_flag, category
FROM candidate_rows WHERE source_format = 'api'
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY downloaded_at DESC, is_later DESC, row_id DESC) = 1
    AND reason IS NULL
