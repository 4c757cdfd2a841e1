SELECT project_id, file_bucket, count(*) AS file_count, coalesce(sum(file_size), 0)::BIGINT AS total_bytes,
       count(*) - count(file_size) AS unsized_files
FROM merged_live_files
GROUP BY ALL
