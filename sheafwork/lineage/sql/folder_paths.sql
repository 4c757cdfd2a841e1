SELECT entity_id, above AS root_id, len(trail) - 1 AS depth, entity_path,
       coalesce(above = project_id, false) AS in_own_project
FROM file_catalog
LEFT JOIN (SELECT c.* FROM catalog_climbs c ANTI JOIN file_catalog p ON p.entity_id = c.above) USING (entity_id)
