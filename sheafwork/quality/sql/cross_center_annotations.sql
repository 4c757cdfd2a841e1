SELECT r.center, f.project_id AS storing_project, f.center AS storing_center, count(*) AS record_count,
       count(DISTINCT entity_id) AS file_count
FROM conformed_records r
JOIN live_files f USING (entity_id)
WHERE file_based AND r.center IS DISTINCT FROM f.center
GROUP BY ALL
