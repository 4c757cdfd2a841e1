-- The status, component and record count of every upload.
SELECT manifest_id, version_number, u.uploaded_at, uploaded_by,
       CASE WHEN record_count IS NULL THEN 'malformed'
            WHEN record_count = 0 OR h.field IS NULL THEN 'missing_component'
            WHEN cell_value IS NULL THEN 'null_component'
            WHEN t.depends_on IS NULL THEN 'unknown_component'
            ELSE 'ok' END AS status,
       cell_value AS component, record_count
FROM distinct_uploads u
LEFT JOIN readable_uploads USING (manifest_id, version_number)
LEFT JOIN (FROM upload_headers WHERE header_name = 'Component') h USING (manifest_id, version_number)
LEFT JOIN (FROM upload_cells WHERE header_name = 'Component' AND row_idx = 0) USING (manifest_id, version_number)
LEFT JOIN model_terms t ON t.label = lower(cell_value)
