-- uses: chosen_records
WITH RECURSIVE findings AS (
    SELECT point_code, dense_rank() OVER (ORDER BY point_code, sample_id, sampled_at, material) AS sample,
        replace(test_key, 'conductivity at 20c', 'conductivity at 20 c') AS key,
        bool_or(result_value > 0 AND coalesce(qualifier, '') NOT IN ('<', '<=')) AS is_detected
    FROM chosen_records WHERE selection = 'contaminants' AND point_code IS NOT NULL AND sample_id IS NOT NULL
    GROUP BY point_code, sample_id, sampled_at, material, key
), subsets AS (
    SELECT point_code, sample, [key] AS keys, is_detected FROM findings
    UNION ALL
    SELECT s.point_code, sample, list_append(s.keys, f.key), s.is_detected AND f.is_detected
    FROM subsets s JOIN findings f USING (sample) WHERE f.key > s.keys[-1]
    QUALIFY count(*) FILTER (s.is_detected AND f.is_detected) OVER (PARTITION BY s.keys, f.key)
        >= (SELECT greatest(5, max(sample) / 1000) FROM findings)
)
SELECT array_to_string(keys, chr(9)) AS members, len(keys)::INT AS member_count,
    count(*) FILTER (is_detected) AS detected_samples, count(DISTINCT point_code) FILTER (is_detected) AS point_count,
    count(*) AS measured_samples
FROM subsets WHERE len(keys) > 1 GROUP BY keys
