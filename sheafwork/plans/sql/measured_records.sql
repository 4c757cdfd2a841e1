-- The provenance of each stored row, with the number of columns of its table.
SELECT component, center, manifest_id, manifest_version, column_count
FROM stored_records
JOIN (SELECT component, count(*) AS column_count FROM data_dictionary GROUP BY ALL) USING (component)
