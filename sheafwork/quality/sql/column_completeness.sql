SELECT component, center, attribute, row_count, coalesce(filled, 0) AS filled_rows,
       filled_rows / row_count AS fill_rate
FROM (SELECT component, center, count(*) AS row_count FROM conformed_records GROUP BY ALL)
JOIN component_attributes USING (component)
LEFT JOIN (SELECT component, center, attribute, count(*) AS filled
           FROM conformed_cells GROUP BY ALL) USING (component, center, attribute)
WHERE attribute <> 'Uuid'
