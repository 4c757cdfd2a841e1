SELECT entity_id, attribute, count(DISTINCT cell_value) AS value_count, count(DISTINCT manifest_id) AS manifest_count,
       min(cell_value) AS least_value, max(cell_value) AS greatest_value
FROM conformed_records r
JOIN conformed_cells USING (manifest_id, row_idx)
WHERE r.file_based AND entity_id IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
