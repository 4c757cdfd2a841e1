SELECT DISTINCT cds_release, entity_id, entity_name AS file_name, file_size, file_md5 AS md5, cloud_storage_path,
       if(entity_name || file_size || file_md5 || cloud_storage_path IS NULL, 'held', 'listed') AS outcome
FROM released_entities
LEFT JOIN live_files USING (entity_id)
WHERE cds_release IS NOT NULL AND entity_id IS NOT NULL
