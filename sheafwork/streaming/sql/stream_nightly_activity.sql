WITH dated AS (
    SELECT *,
           timezone('America/New_York', changed_at) AS changed,
           timezone('America/New_York', received_at) AS received,
           changed::DATE + (hour(changed) >= 2)::INT AS refresh_date,
           received::DATE + (hour(received) >= 2)::INT AS received_date
    FROM distinct_changes
)
SELECT refresh_date, project_id, count(*) AS change_count,
       count(*) FILTER (change_type = 'create') AS create_count,
       count(*) FILTER (change_type = 'update') AS update_count,
       count(*) FILTER (change_type = 'delete') AS delete_count,
       count(DISTINCT entity_id) AS entity_count,
       count(*) FILTER (received_date > refresh_date) AS late_count
FROM dated
GROUP BY refresh_date, project_id
