-- The chosen manifests whose records are published.
SELECT manifest_id, manifest_version AS version_number, center, component, record_count,
       regexp_matches(component, 'Level|Auxiliary|Other|ExSeq|Experiment') AS file_based
FROM validate_manifests
WHERE status = 'ok'
