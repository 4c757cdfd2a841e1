WITH early_versions AS (
    SELECT manifest_id, max(version_number) AS manifest_version
    FROM manifest_files WHERE uploaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY ALL
), earlier AS (
    SELECT manifest_id, manifest_version, center_name AS center
    FROM (SELECT max(manifest_id) AS manifest_id, max(project_id) AS project_id
          FROM manifest_candidates JOIN early_versions USING (manifest_id) GROUP BY parent_id)
    JOIN early_versions USING (manifest_id)
    JOIN projects USING (project_id)
    JOIN centers ON center_name = project_name
)
SELECT manifest_id,
       CASE WHEN e.center IS NULL THEN 'added'
            WHEN l.center IS NULL THEN 'removed'
            WHEN e.center = l.center AND e.manifest_version = l.manifest_version THEN 'kept'
            ELSE 'replaced' END AS outcome,
       component, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after
FROM earlier e
FULL JOIN discover_manifests l USING (manifest_id)
LEFT JOIN (SELECT manifest_id, count(*) AS n FROM past_night_records GROUP BY ALL) b USING (manifest_id)
LEFT JOIN (SELECT manifest_id, component, count(*) AS n FROM stored_records GROUP BY ALL) a USING (manifest_id)
