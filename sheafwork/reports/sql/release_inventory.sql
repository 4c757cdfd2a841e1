WITH released AS (
    FROM published_records WHERE file_based AND entity_id IS NOT NULL AND data_release IS NOT NULL
), levels AS (
    SELECT 0::BIGINT AS group_level, data_release, center, component, entity_id, file_size FROM released
    UNION SELECT 1, data_release, center, NULL, entity_id, file_size FROM released
    UNION SELECT 2, data_release, NULL, NULL, entity_id, file_size FROM released
    UNION SELECT 3, NULL, NULL, NULL, entity_id, file_size FROM released
)
SELECT group_level, data_release, center, component, count(*) AS file_count,
       coalesce(sum(file_size), 0)::BIGINT AS total_bytes, count(*) - count(file_size) AS unsized_files
FROM levels
GROUP BY ALL
