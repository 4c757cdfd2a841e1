SELECT manifest_id, parent_id, project_id, center_name AS center, center_code,
       (SELECT max(version_number) FROM manifest_files f WHERE f.manifest_id = s.manifest_id) AS manifest_version
FROM select_manifests s
JOIN projects USING (project_id)
JOIN centers ON center_name = project_name
