SELECT component, entity_id, p.file_size AS old_size, m.file_size AS new_size, p.md5 AS old_md5,
       m.file_md5 AS new_md5, p.cloud_storage_path AS old_path, m.cloud_storage_path AS new_path,
       count(*) AS row_count
FROM published_records p
LEFT JOIN merged_live_files m USING (entity_id)
WHERE file_based
  AND (old_size IS DISTINCT FROM new_size OR old_md5 IS DISTINCT FROM new_md5 OR old_path IS DISTINCT FROM new_path)
GROUP BY ALL
