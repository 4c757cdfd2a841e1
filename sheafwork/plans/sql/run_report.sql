SELECT status AS kind, center, component, manifest_id AS subject FROM validate_manifests
UNION ALL
SELECT 'undocumented_column', NULL, component, attribute FROM data_dictionary WHERE description_source = 'default'
