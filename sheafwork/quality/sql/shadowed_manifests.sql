WITH losers AS (
    SELECT c.manifest_id, parent_id, d.manifest_id AS chosen_id, center,
           (SELECT max(version_number) FROM manifest_files f WHERE f.manifest_id = c.manifest_id) AS version_number
    FROM manifest_candidates c
    JOIN discover_manifests d USING (parent_id)
    WHERE c.manifest_id <> d.manifest_id
)
SELECT manifest_id, parent_id, chosen_id, center, coalesce(status, 'no_content') AS status,
       count(DISTINCT cell_value) AS listed_entities,
       count(DISTINCT cell_value) FILTER (kept IS NULL) AS lost_entities
FROM losers
LEFT JOIN upload_verdicts USING (manifest_id, version_number)
LEFT JOIN (FROM upload_cells WHERE header_name = 'entityId') USING (manifest_id, version_number)
LEFT JOIN (SELECT manifest_id AS chosen_id, entity_id AS cell_value, true AS kept
           FROM conformed_records) USING (chosen_id, cell_value)
GROUP BY ALL
