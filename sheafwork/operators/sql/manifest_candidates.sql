-- The files that compete to be their folder's manifest.
SELECT entity_id AS manifest_id, parent_id, project_id, modified_on
FROM live_files
WHERE is_manifest AND parent_id IS NOT NULL
