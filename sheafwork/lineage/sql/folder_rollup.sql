SELECT d.entity_id AS folder_id, count(*) FILTER (f.parent_id = d.entity_id) AS direct_files,
       count(f.entity_id) AS total_files, coalesce(sum(f.file_size), 0)::BIGINT AS total_bytes,
       count(*) FILTER (contains(f.entity_name, 'storage_manifest')) AS manifest_count,
       max(f.modified_on) AS last_modified
FROM file_catalog d
LEFT JOIN (FROM catalog_climbs JOIN file_catalog USING (entity_id) WHERE entity_type = 'file') f ON f.top = d.entity_id
WHERE d.entity_type = 'folder'
GROUP BY d.entity_id
