SELECT project_id, project_name, coalesce(project_name IN (SELECT center_name FROM centers), false) AS approved,
       manifest_count, candidate_count, last_modified
FROM (SELECT project_id, count(*) AS manifest_count, sum(candidate_count)::BIGINT AS candidate_count,
             max(modified_on) AS last_modified
      FROM select_manifests GROUP BY ALL)
LEFT JOIN projects USING (project_id)
