-- Every accepted record, with its attributes as the map `cell` and as the text `cells`.
WITH filled AS (
    SELECT manifest_id, row_idx, map_from_entries(list((attribute, cell_value) ORDER BY attribute)) AS cell,
           string_agg(attribute || '=' || cell_value, '|' ORDER BY attribute)
               FILTER (attribute NOT IN ('entityId', 'Id')) AS rendered
    FROM conformed_cells
    GROUP BY ALL
)
SELECT manifest_id, row_idx, component, center, version_number AS manifest_version,
       cell['entityId'] AS entity_id, cell['Id'] AS id, coalesce(rendered, '') AS cells, cell, file_based
FROM (SELECT *, unnest(range(record_count)) AS row_idx FROM accepted_manifests)
LEFT JOIN filled USING (manifest_id, row_idx)
