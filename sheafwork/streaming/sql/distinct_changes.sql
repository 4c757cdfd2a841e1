-- Each change once.
SELECT DISTINCT *, coalesce(contains(entity_name, 'storage_manifest'), false) AS is_manifest FROM catalog_changes
