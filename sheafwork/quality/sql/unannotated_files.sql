SELECT center, parent_id, count(*) AS file_count, count(*) FILTER (described IS NULL) AS unannotated_count,
       coalesce(sum(file_size) FILTER (described IS NULL), 0)::BIGINT AS unannotated_bytes
FROM live_files
LEFT JOIN (SELECT DISTINCT entity_id, true AS described FROM conformed_records WHERE file_based) USING (entity_id)
WHERE center IS NOT NULL AND NOT is_manifest
GROUP BY ALL
HAVING unannotated_count > 0
