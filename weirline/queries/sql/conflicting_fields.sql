-- The counts of `conflict_diff`. Its examples are left out, because engines spell numbers differently.
-- uses: payloads
SELECT source_format, record_id, field_name, count(DISTINCT coalesce(value, '')) AS value_count,
    count(*) - count(value) AS null_copies
FROM (SELECT source_format, record_id, payload.* FROM payloads
      QUALIFY count(*) OVER (PARTITION BY source_format, record_id) > 1)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (source_format, record_id))))
GROUP BY 1, 2, 3 HAVING value_count > 1
