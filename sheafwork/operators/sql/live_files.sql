-- Files outside the test projects, with their center and storage address.
SELECT f.*, c.center_name AS center,
       CASE WHEN contains(handle_type, 'S3') THEN 's3' WHEN handle_type IS NOT NULL THEN 'gs' END AS scheme,
       scheme || '://' || file_bucket || '/' || file_key AS cloud_storage_path,
       coalesce(contains(entity_name, 'storage_manifest'), false) AS is_manifest
FROM file_catalog f
LEFT JOIN projects p USING (project_id)
LEFT JOIN centers c ON c.center_name = p.project_name
WHERE entity_type = 'file' AND f.project_id NOT IN ('ent91', 'ent92', 'ent93', 'ent94', 'ent95')
