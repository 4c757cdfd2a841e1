WITH dated AS (
    SELECT center, file_size, date_trunc('month', make_timestamp(epoch_us(created_on)))::DATE AS month_start
    FROM live_files WHERE center IS NOT NULL AND created_on IS NOT NULL
), months AS (
    SELECT center, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated GROUP BY center
), monthly AS (
    SELECT center, month_start, count(d.center) AS new_files, coalesce(sum(file_size), 0)::BIGINT AS new_bytes
    FROM months LEFT JOIN dated d USING (center, month_start) GROUP BY ALL
)
SELECT *, (sum(new_files) OVER so_far)::BIGINT AS total_files, (sum(new_bytes) OVER so_far)::BIGINT AS total_bytes
FROM monthly
WINDOW so_far AS (PARTITION BY center ORDER BY month_start)
