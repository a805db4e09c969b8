-- The parsed rows with their unit labels and the review status of those.
-- uses: parsed_rows
WITH labelled AS (
    SELECT parsed_rows.*, CASE WHEN source_format = 'api' THEN coalesce(short_label, raw_unit) ELSE raw_unit END AS unit
    FROM parsed_rows LEFT JOIN unit_labels ON long_label = upper(raw_unit)
)
SELECT *,
    CASE WHEN unit <> raw_unit THEN 'LABEL_ONLY' ELSE 'NONE' END AS conversion_code,
    CASE WHEN source_format = 'legacy' THEN 'SOURCE_NATIVE_LEGACY'
         WHEN lower(unit) IN (SELECT term FROM rule_terms WHERE rule_name = 'non_quantitative_unit')
            THEN 'NON_QUANTITATIVE'
         WHEN upper(raw_unit) = 'UNITLESS VALUE' THEN 'UNITLESS_REVIEW_REQUIRED'
         WHEN unit <> raw_unit THEN 'REVIEWED_MAPPING'
         ELSE 'UNREVIEWED_RETAINED' END AS unit_status
FROM labelled
