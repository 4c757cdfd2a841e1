SELECT m.*, s.manifest_id AS snapshot_manifest_id
FROM (WITH file_catalog AS (FROM catalog_upsert) FROM ({select_manifests})) m
LEFT JOIN select_manifests s USING (parent_id)
