-- Every entity with itself and each of its ancestors as `top`, and what lies between them.
WITH RECURSIVE climbs(entity_id, top, above, trail, entity_path) AS (
    SELECT entity_id, entity_id, parent_id, [entity_id], coalesce(entity_name, '') FROM file_catalog
    UNION ALL
    SELECT c.entity_id, p.entity_id, p.parent_id, list_append(trail, p.entity_id),
           coalesce(p.entity_name, '') || '/' || entity_path
    FROM climbs c
    JOIN file_catalog p ON p.entity_id = c.above
    WHERE NOT list_contains(trail, p.entity_id)
)
FROM climbs
