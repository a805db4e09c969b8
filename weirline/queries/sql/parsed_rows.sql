-- Every raw row of the three record tables, with text stripped and times, numbers and codes read.
WITH raw AS (
    SELECT 'legacy' AS source_format, false AS is_later, * FROM legacy_measurements
    UNION ALL BY NAME SELECT 'api' AS source_format, false AS is_later, * FROM api_observations
    UNION ALL BY NAME SELECT 'api' AS source_format, true AS is_later, * FROM api_refresh
), stripped AS (
    SELECT is_later, row_id, source_file, downloaded_at,
        regexp_replace(COLUMNS(* EXCLUDE (is_later, row_id, source_file, downloaded_at)),
                       '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
    FROM raw
), split AS (
    SELECT * REPLACE (
            CASE WHEN source_format = 'api' THEN nullif(regexp_extract(raw_result, '^[<>]=?'), '') ELSE qualifier END
                AS qualifier,
            regexp_replace(regexp_replace(test_code, '\.0$', ''), '^0+([0-9]+)$', '\1') AS test_code),
        CASE WHEN source_format = 'api' THEN regexp_replace(raw_result, '^[<>]=?[\s\pZ]*', '') ELSE raw_result END
            AS result_value
    FROM stripped
), typed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
         FOR text IN [result_value, easting, northing, latitude, longitude]] AS numbers,
        CASE WHEN regexp_full_match(
                sample_time, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?')
            THEN coalesce(try_strptime(sample_time[:10], '%Y-%m-%d'), try_strptime(sample_time[:10], '%m/%d/%Y'),
                          try_strptime(sample_time[:10], '%d/%m/%Y'))::DATE
                 + coalesce(try_cast(sample_time[12:] AS TIME), TIME '00:00') END AS sampled_at
    FROM split
)
SELECT * EXCLUDE (numbers) REPLACE (
        numbers[1] AS result_value, numbers[2] AS easting, numbers[3] AS northing,
        numbers[4] AS latitude, numbers[5] AS longitude),
    nullif(CASE WHEN source_format = 'api' THEN regexp_extract(record_id, '/sample/([^/]+)/observation/', 1)
                ELSE regexp_extract(record_id, '-([0-9]+)-[^-/?#]+$', 1) END, '') AS sample_id,
    translate(replace(lower(regexp_replace(test_name, '[\s\v\x{85}\pZ]+', ' ', 'g')), 'ß', 'ss'), 'µς', 'μσ')
        AS test_key
FROM typed
