-- uses: judged_rows, payloads
WITH members AS (
    SELECT 'frozen' AS snapshot, *, frequency AS test_rows FROM judged_rows WHERE NOT is_later
    UNION ALL SELECT 'refreshed', *, refreshed_frequency FROM judged_rows
), records AS (
    SELECT snapshot, source_format, nullif(m.record_id, '') AS id, count(*) AS copies,
        count(DISTINCT payload) AS variants, id IS NOT NULL AND bool_or(reason IS NULL AND test_rows >= 50) AS is_final
    FROM members m LEFT JOIN payloads USING (source_format, is_later, row_id) GROUP BY 1, 2, 3
), gates AS (
    SELECT snapshot, coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS blank_record_ids,
        count(*) FILTER (variants > 1) AS identity_conflicts,
        (count(*) FILTER (is_final) = 0)::BIGINT AS no_surviving_rows,
        count(*) FILTER (is_final) - count(DISTINCT sha256(source_format || '|' || id)) FILTER (is_final)
            AS record_hash_collisions
    FROM unnest(['frozen', 'refreshed']) names(snapshot) LEFT JOIN records USING (snapshot) GROUP BY 1
)
SELECT *, violations = 0 AS passed FROM gates UNPIVOT (violations FOR gate IN (COLUMNS(* EXCLUDE (snapshot))))
