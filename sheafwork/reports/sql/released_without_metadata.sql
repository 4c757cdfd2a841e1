SELECT r.entity_id, first_release,
       CASE WHEN c.entity_id IS NULL THEN 'not_in_catalog'
            WHEN c.entity_type IS DISTINCT FROM 'file' THEN 'not_a_file'
            WHEN f.entity_id IS NULL THEN 'excluded_project'
            ELSE 'no_record' END AS reason,
       f.center
FROM (SELECT entity_id, min(data_release) AS first_release FROM released_entities GROUP BY ALL) r
ANTI JOIN (FROM published_records WHERE file_based OR component = 'AccessoryManifest') p ON p.entity_id = r.entity_id
LEFT JOIN file_catalog c ON c.entity_id = r.entity_id
LEFT JOIN live_files f ON f.entity_id = r.entity_id
WHERE r.entity_id IS NOT NULL
