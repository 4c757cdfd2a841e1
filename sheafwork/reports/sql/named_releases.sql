-- The distinct pairs of entity and release label.
SELECT DISTINCT entity_id, data_release FROM released_entities WHERE entity_id IS NOT NULL AND data_release IS NOT NULL
