SELECT lower(file_md5) AS md5, file_size, count(*) AS copy_count, count(DISTINCT project_id) AS project_count,
       first(entity_id ORDER BY created_on NULLS LAST, entity_id) AS original_id,
       file_size * (count(*) - 1) AS spare_bytes
FROM live_files
WHERE file_md5 IS NOT NULL AND file_size > 0
GROUP BY lower(file_md5), file_size
HAVING count(*) > 1
