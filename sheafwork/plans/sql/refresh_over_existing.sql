WITH earlier AS (
    SELECT component, count(*) AS rows_before, max(column_count) AS columns_before
    FROM past_night_records GROUP BY ALL
), later AS (
    WITH data_model AS (FROM data_model_draft)
    SELECT component, count(*) AS row_count, max(column_count) AS column_count
    FROM ({measured_records}) GROUP BY ALL
)
SELECT component,
       CASE WHEN rows_before IS NULL THEN 'created' WHEN row_count IS NULL THEN 'stale' ELSE 'replaced' END
           AS table_state,
       rows_before, columns_before,
       coalesce(row_count, rows_before) AS rows_after, coalesce(column_count, columns_before) AS columns_after
FROM earlier FULL JOIN later USING (component)
