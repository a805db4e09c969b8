-- The newest raw API row of each record, over the frozen snapshot and the later downloads.
WITH versions AS (
    SELECT *, false AS is_later FROM api_observations UNION ALL BY NAME SELECT *, true AS is_later FROM api_refresh
), identified AS (
    SELECT *, regexp_replace(record_id, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS id FROM versions
)
SELECT * EXCLUDE (is_later, id) FROM identified WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY downloaded_at DESC, is_later DESC, row_id DESC) = 1
