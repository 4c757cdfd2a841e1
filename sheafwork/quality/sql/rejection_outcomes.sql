SELECT status, count(*) AS upload_count, count(*) FILTER (next_status = 'ok') AS fixed_count,
       count(*) FILTER (next_status <> 'ok') AS failed_again_count, count(*) - count(next_status) AS abandoned_count,
       (sum(greatest(waited, 0) // 1000000) FILTER (next_status = 'ok') // nullif(fixed_count, 0))::BIGINT
           AS mean_fix_seconds
FROM (SELECT status, lead(status) OVER by_version AS next_status,
             lead(epoch_us(uploaded_at)) OVER by_version - epoch_us(uploaded_at) AS waited
      FROM upload_verdicts
      WINDOW by_version AS (PARTITION BY manifest_id ORDER BY version_number))
WHERE status <> 'ok'
GROUP BY status
