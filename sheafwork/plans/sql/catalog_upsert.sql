WITH last_changes AS (
    SELECT *, min(changed_at) OVER (PARTITION BY entity_id) AS first_changed_at
    FROM catalog_changes
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY changed_at DESC, change_id DESC) = 1
), applying AS (
    SELECT c.*, if(s.entity_id IS NULL, first_changed_at, s.created_on) AS created_on
    FROM last_changes c
    LEFT JOIN file_catalog s ON s.entity_id = c.entity_id
    WHERE s.modified_on IS NULL OR s.modified_on < changed_at
)
SELECT entity_id, entity_name, entity_type, project_id, parent_id, created_on, changed_at AS modified_on,
       changed_by AS modified_by, version_number, file_size, file_md5, handle_type, file_bucket, file_key
FROM applying
WHERE change_type <> 'delete'
UNION ALL BY NAME
FROM file_catalog ANTI JOIN applying USING (entity_id)
