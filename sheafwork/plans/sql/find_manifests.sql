SELECT *, CASE WHEN manifest_id IN (SELECT manifest_id FROM discover_manifests) THEN 'chosen'
               WHEN manifest_id IN (SELECT manifest_id FROM select_manifests) THEN 'unapproved_project'
               ELSE 'shadowed' END AS fate
FROM manifest_candidates
