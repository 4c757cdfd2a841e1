SELECT entity_id, center, file_size, manifest_count,
       CASE WHEN cloud_storage_path IS NULL THEN 'no_location'
            WHEN file_size IS NULL OR file_size <= 0 THEN 'no_size'
            WHEN regexp_full_match(file_md5, '[0-9a-fA-F]{32}') IS NOT TRUE THEN 'bad_checksum'
            WHEN entity_id IN (SELECT entity_id FROM conflicting_annotations) THEN 'conflicting'
            ELSE 'ready' END AS verdict
FROM live_files
JOIN (SELECT entity_id, count(DISTINCT manifest_id) AS manifest_count
      FROM conformed_records WHERE file_based GROUP BY ALL) USING (entity_id)
ANTI JOIN named_releases USING (entity_id)
