-- What each row with an id says about its observation, as comparable text.
-- uses: canonical_rows
WITH texts AS (
    SELECT source_format, is_later, row_id, nullif(nfc_normalize(COLUMNS([
        'sample_id', 'point_code', 'point_label', 'material', 'sampled_at', 'test_code', 'test_name', 'raw_result',
        'result_value', 'qualifier', 'raw_unit', 'unit', 'purpose', 'easting', 'northing', 'point_uri', 'test_label',
        'interpretation', 'is_compliance', 'latitude', 'longitude', 'point_region', 'point_area', 'point_sub_area',
        'point_status', 'point_type'])::VARCHAR), '')
    FROM canonical_rows
), packed AS (
    SELECT source_format, is_later, row_id,
        struct_pack(*COLUMNS(* EXCLUDE (source_format, is_later, row_id))) AS payload
    FROM texts
)
SELECT source_format, is_later, row_id, record_id, source_file, downloaded_at, raw_result, payload
FROM canonical_rows JOIN packed USING (source_format, is_later, row_id) WHERE record_id <> ''
