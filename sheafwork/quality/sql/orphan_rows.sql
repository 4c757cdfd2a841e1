SELECT manifest_id, row_idx, component, center, r.entity_id,
       CASE WHEN r.entity_id IS NULL THEN 'no_id'
            WHEN c.entity_id IS NULL THEN 'not_in_catalog'
            WHEN entity_type IS DISTINCT FROM 'file' THEN 'not_a_file'
            ELSE 'excluded_project' END AS reason
FROM conformed_records r
LEFT JOIN file_catalog c ON c.entity_id = r.entity_id
ANTI JOIN live_files f ON f.entity_id = r.entity_id
WHERE file_based
