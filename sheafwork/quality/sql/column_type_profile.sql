SELECT component, attribute, count(*) AS filled_cells,
       count(*) FILTER (regexp_full_match(cell_value, '[+-]?[0-9]{1,18}')) AS integer_cells,
       count(*) FILTER (regexp_full_match(cell_value, '[+-]?[0-9]{1,18}\.[0-9]+')) AS decimal_cells,
       count(*) FILTER (lower(cell_value) IN ('true', 'false')) AS boolean_cells,
       filled_cells - integer_cells - decimal_cells - boolean_cells AS other_cells,
       CASE WHEN integer_cells >= 0.95 * filled_cells THEN 'integer'
            WHEN integer_cells + decimal_cells >= 0.95 * filled_cells THEN 'decimal'
            WHEN boolean_cells >= 0.95 * filled_cells THEN 'boolean'
            ELSE 'string' END AS suggested_type
FROM conformed_cells
GROUP BY component, attribute
