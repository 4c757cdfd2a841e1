SELECT v.manifest_id, v.center, v.status, g.manifest_id AS good_manifest_id, g.version_number AS good_version,
       g.uploaded_at AS good_uploaded_at, g.component AS good_component, g.record_count AS good_records
FROM validate_manifests v
JOIN discover_manifests d USING (manifest_id)
LEFT JOIN (FROM manifest_candidates JOIN upload_verdicts USING (manifest_id) WHERE status = 'ok') g USING (parent_id)
WHERE v.status <> 'ok'
QUALIFY row_number() OVER (PARTITION BY v.manifest_id
                           ORDER BY g.uploaded_at DESC, g.manifest_id DESC, g.version_number DESC) = 1
