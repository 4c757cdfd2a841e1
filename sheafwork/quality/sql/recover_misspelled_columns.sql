WITH repairs AS (
    SELECT manifest_id, header_name, attribute FROM header_near_misses
    QUALIFY row_number() OVER (PARTITION BY manifest_id, attribute ORDER BY edit_distance, header_name) = 1
), renamed AS (
    SELECT manifest_id, row_idx, component, coalesce(attribute, header_name) AS attribute, cell_value,
           repairs.attribute IS NOT NULL AS recovered
    FROM accepted_manifests
    JOIN upload_cells USING (manifest_id, version_number)
    LEFT JOIN repairs USING (manifest_id, header_name)
), filled AS (
    SELECT manifest_id, row_idx, max(cell_value) FILTER (attribute = 'entityId') AS entity_id,
           arg_min(cell_value, attribute) FILTER (attribute IN ('Id', 'Uuid')) AS id,
           string_agg(attribute || '=' || cell_value, '|' ORDER BY attribute) FILTER (
               attribute NOT IN ('entityId', 'Id', 'Uuid', 'Center', 'Manifest_Id', 'Manifest_Version')) AS cells,
           count(*) FILTER (recovered) AS recovered_cells
    FROM renamed JOIN component_attributes USING (component, attribute)
    GROUP BY ALL
)
SELECT manifest_id, row_idx, component, center, manifest_version, f.entity_id, f.id,
       coalesce(f.cells, '') AS cells, coalesce(recovered_cells, 0) AS recovered_cells
FROM conformed_records LEFT JOIN filled f USING (manifest_id, row_idx)
