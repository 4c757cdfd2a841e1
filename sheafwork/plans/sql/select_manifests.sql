SELECT parent_id, max(manifest_id) AS manifest_id, max(project_id) AS project_id,
       max(modified_on) AS modified_on, count(*) AS candidate_count
FROM manifest_candidates
GROUP BY parent_id
