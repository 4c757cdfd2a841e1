WITH paused AS (
    SELECT *, coalesce(epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER in_order > 1800e6, true) AS opens
    FROM distinct_changes
    WHERE changed_by IS NOT NULL
    WINDOW in_order AS (PARTITION BY changed_by ORDER BY changed_at)
)
SELECT changed_by, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS change_count,
       count(*) FILTER (change_type = 'create') AS created_count,
       coalesce(sum(file_size) FILTER (change_type = 'create'), 0)::BIGINT AS created_bytes,
       bool_or(is_manifest) AS touched_manifest
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY changed_by ORDER BY changed_at) AS session_number FROM paused)
GROUP BY changed_by, session_number
