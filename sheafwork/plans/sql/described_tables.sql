-- Each accepted component with the size and the columns of its table, which are null if it is refused.
SELECT component, row_count, column_count, filled_cells, if(row_count IS NULL, NULL, names) AS dictionary_columns
FROM (SELECT component, string_agg(column_name, '|' ORDER BY column_name) AS names FROM data_dictionary GROUP BY ALL)
LEFT JOIN nightly_refresh USING (component)
