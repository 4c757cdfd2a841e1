WITH named AS (
    SELECT manifest_id, row_idx, parent_id, string_split(cell['Filename'], '/')[-1] AS base_name
    FROM orphan_rows
    JOIN conformed_records USING (manifest_id, row_idx)
    JOIN discover_manifests USING (manifest_id)
)
SELECT manifest_id, row_idx, base_name, count(entity_id) AS match_count,
       if(match_count = 1, min(entity_id), NULL) AS proposed_entity_id
FROM named n
LEFT JOIN live_files f ON f.parent_id = n.parent_id AND entity_name = base_name
WHERE base_name IS NOT NULL
GROUP BY manifest_id, row_idx, base_name
