-- uses: final_records
WITH keyed AS (
    SELECT source_format, record_id, strftime(sampled_at, '%Y-%m-%d %H:%M:%S') AS moment, coalesce(
        'EA|' || point_code || '|' || sample_id || '|' || test_code || '|' || moment,
        'FB|' || sha1(concat(moment, '|', point_code, '|', point_label, '|', material, '|', test_code, '|', test_name,
                             '|', printf('%.9e', result_value), '|', qualifier, '|', unit))) AS observation_key
    FROM final_records
)
SELECT * EXCLUDE (moment), count(*) OVER (PARTITION BY observation_key) AS replicate_count FROM keyed
