WITH used AS (
    SELECT component, center, data_release, unnest(map_keys(cell)) AS attribute,
           unnest(map_values(cell)) AS allowed_value
    FROM published_records
)
SELECT component, attribute, allowed_value, count(center) AS row_count, count(DISTINCT center) AS center_count,
       count(data_release) AS released_rows,
       row_number() OVER (PARTITION BY component, attribute ORDER BY count(center) DESC, allowed_value) AS facet_rank
FROM resolve_attributes
JOIN allowed_values ON label = lower(replace(attribute, ' ', ''))
LEFT JOIN used USING (component, attribute, allowed_value)
GROUP BY component, attribute, allowed_value
