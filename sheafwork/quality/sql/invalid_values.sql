WITH counted AS (
    SELECT component, center, attribute, cell_value, count(*) AS cell_count,
           count(DISTINCT manifest_id) AS manifest_count
    FROM conformed_cells GROUP BY ALL
)
SELECT c.*, arg_min(allowed_value, item_index) FILTER (item_label = lower(replace(cell_value, ' ', ''))) AS suggestion
FROM counted c
JOIN allowed_values ON label = lower(replace(attribute, ' ', ''))
GROUP BY ALL
HAVING NOT bool_or(allowed_value = cell_value)
