SELECT d.manifest_id, center, manifest_version, coalesce(status, 'no_content') AS status, component, record_count
FROM discover_manifests d
LEFT JOIN upload_verdicts v ON v.manifest_id = d.manifest_id AND version_number = manifest_version
