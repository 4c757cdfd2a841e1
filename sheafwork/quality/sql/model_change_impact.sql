WITH present AS (
    SELECT component, attribute FROM resolve_attributes
), drafted AS (
    SELECT component, attribute
    FROM (WITH data_model AS (FROM data_model_draft) FROM ({component_attributes}))
    WHERE component IN (SELECT component FROM present)
), differing AS (
    SELECT *, 'added' AS change_kind FROM (FROM drafted EXCEPT FROM present)
    UNION ALL
    SELECT *, 'dropped' FROM (FROM present EXCEPT FROM drafted)
)
SELECT d.component, attribute, change_kind, count(manifest_id) AS manifest_count,
       coalesce(sum(filled_cells), 0)::BIGINT AS cell_count
FROM differing d
LEFT JOIN accepted_headers h ON h.component = d.component AND header_name = attribute
GROUP BY ALL
