SELECT center, scheme, file_bucket, count(*) AS file_count, coalesce(sum(file_size), 0)::BIGINT AS total_bytes,
       max(file_size) AS largest_bytes, count(*) FILTER (released) AS released_files,
       coalesce(sum(file_size) FILTER (released), 0)::BIGINT AS released_bytes
FROM (SELECT *, entity_id IN (SELECT entity_id FROM named_releases) AS released FROM live_files)
GROUP BY ALL
