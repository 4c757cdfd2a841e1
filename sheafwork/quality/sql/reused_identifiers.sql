WITH claims AS (
    SELECT manifest_id, row_idx, attribute, cell_value AS identifier
    FROM conformed_cells
    WHERE attribute = 'Id'
       OR attribute = 'Participant ID' AND component = 'Participant'
       OR attribute = 'Biospecimen ID' AND component = 'Biospecimen'
       OR attribute = 'Data File ID' AND file_based
)
SELECT attribute, identifier, count(DISTINCT (component, entity_id, id, cells)) AS variant_count,
       count(DISTINCT manifest_id) AS manifest_count, count(DISTINCT center) AS center_count
FROM claims
JOIN conformed_records USING (manifest_id, row_idx)
GROUP BY ALL
HAVING variant_count > 1
