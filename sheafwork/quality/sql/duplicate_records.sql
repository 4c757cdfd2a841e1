SELECT min(manifest_id) AS manifest_id, first(row_idx ORDER BY manifest_id, row_idx) AS row_idx, component,
       count(*) AS copy_count, count(DISTINCT manifest_id) AS manifest_count, count(DISTINCT center) AS center_count
FROM conformed_records
GROUP BY component, entity_id, id, cells
HAVING count(*) > 1
