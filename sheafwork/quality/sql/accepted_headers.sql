-- Every header of every accepted manifest, its filled cells, and whether the model drops it.
SELECT manifest_id, component, center, header_name, origin IS NULL AS dropped, count(cell_value) AS filled_cells
FROM accepted_manifests
JOIN upload_headers USING (manifest_id, version_number)
LEFT JOIN upload_cells USING (manifest_id, version_number, header_name)
LEFT JOIN (SELECT component, attribute AS header_name, origin FROM component_attributes) USING (component, header_name)
GROUP BY ALL
