-- The non-null attributes of every accepted record, with Id filled from Uuid.
SELECT manifest_id, row_idx, component, center, file_based,
       if(header_name = 'Uuid', 'Id', header_name) AS attribute,
       arg_min(cell_value, header_name) AS cell_value
FROM accepted_manifests
JOIN upload_cells USING (manifest_id, version_number)
JOIN (SELECT component, attribute AS header_name FROM component_attributes) USING (component, header_name)
WHERE header_name NOT IN ('Center', 'Manifest_Id', 'Manifest_Version')
GROUP BY ALL
