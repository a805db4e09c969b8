-- uses: payloads
WITH newest AS (
    FROM payloads WHERE source_format = 'api'
    QUALIFY row_number() OVER (PARTITION BY is_later, record_id ORDER BY downloaded_at DESC, row_id DESC) = 1
)
SELECT record_id, n.source_file,
    CASE WHEN o.row_id IS NULL THEN 'added' WHEN o.payload IS NOT DISTINCT FROM n.payload THEN 'unchanged'
         ELSE 'corrected' END AS change_kind,
    o.raw_result AS old_result, n.raw_result AS new_result
FROM (FROM newest WHERE is_later) n LEFT JOIN (FROM newest WHERE NOT is_later) o USING (record_id)
