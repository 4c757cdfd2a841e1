SELECT *, (sum(new_entities) OVER (ORDER BY data_release))::BIGINT AS total_entities,
       (sum(new_bytes) OVER (ORDER BY data_release))::BIGINT AS total_bytes
FROM (SELECT data_release, count(*) AS entity_count, count(*) FILTER (is_new) AS new_entities,
             coalesce(sum(file_size) FILTER (is_new), 0)::BIGINT AS new_bytes
      FROM (SELECT *, data_release = min(data_release) OVER (PARTITION BY entity_id) AS is_new FROM named_releases)
      LEFT JOIN live_files USING (entity_id)
      GROUP BY ALL)
