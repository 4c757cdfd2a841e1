WITH lags AS (
    SELECT center, greatest(epoch_us(min(uploaded_at)) - epoch_us(created_on), 0) // 1000000 AS lag_seconds
    FROM upload_cells
    JOIN readable_uploads USING (manifest_id, version_number)
    JOIN live_files ON entity_id = cell_value
    WHERE header_name = 'entityId' AND center IS NOT NULL AND created_on IS NOT NULL
    GROUP BY entity_id, center, created_on
)
SELECT center, count(*) AS file_count, min(lag_seconds) FILTER (share >= 0.5) AS median_seconds,
       min(lag_seconds) FILTER (share >= 0.9) AS p90_seconds, max(lag_seconds) AS max_seconds
FROM (SELECT *, cume_dist() OVER (PARTITION BY center ORDER BY lag_seconds) AS share FROM lags)
GROUP BY ALL
