SELECT m.component, attribute, cell_value AS null_token, count(*) AS cell_count,
       count(DISTINCT manifest_id) AS manifest_count, allowed_value IS NOT NULL AS is_allowed_value
FROM accepted_manifests m
JOIN upload_texts USING (manifest_id, version_number)
JOIN component_attributes a ON a.component = m.component AND attribute = header_name
LEFT JOIN allowed_values ON label = lower(replace(attribute, ' ', '')) AND allowed_value = cell_value
WHERE is_token
GROUP BY ALL
