SELECT component, row_count, column_count, center_count, manifest_count, filled_cells
FROM (SELECT component, count(*) AS row_count, count(DISTINCT center) AS center_count,
             count(DISTINCT manifest_id) AS manifest_count
      FROM stored_records GROUP BY ALL)
JOIN (SELECT component, count(*) AS column_count, sum(filled_cells)::BIGINT AS filled_cells
      FROM load_csv_tables GROUP BY ALL) USING (component)
