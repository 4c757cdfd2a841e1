SELECT manifest_id, r.center, uploaded_at, count(DISTINCT entity_id) AS file_count,
       count(DISTINCT entity_id) FILTER (modified_on > uploaded_at) AS stale_files, max(modified_on) AS last_modified
FROM conformed_records r
JOIN readable_uploads u USING (manifest_id)
JOIN live_files USING (entity_id)
WHERE file_based AND u.version_number = manifest_version
GROUP BY ALL
HAVING stale_files > 0
