-- The first record of each key in each readable version, with its content.
SELECT * FROM (
    SELECT manifest_id, step, row_idx,
           arg_min(cell_value, list_position(['Id', 'Uuid', 'entityId'], header_name)) AS record_key,
           coalesce(list([header_name, cell_value] ORDER BY header_name)
                        FILTER (header_name NOT IN ('Id', 'Uuid')), []) AS content
    FROM upload_cells
    JOIN version_steps USING (manifest_id, version_number)
    GROUP BY ALL)
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY manifest_id, step, record_key ORDER BY row_idx) = 1
