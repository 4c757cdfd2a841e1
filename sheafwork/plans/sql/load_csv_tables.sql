WITH stored_cells AS (
    SELECT component, column_name, data_type,
           CASE attribute
               WHEN 'entityId' THEN entity_id
               WHEN 'Center' THEN center
               WHEN 'Manifest_Id' THEN manifest_id
               WHEN 'Manifest_Version' THEN manifest_version::VARCHAR
               WHEN 'File_Size' THEN file_size::VARCHAR
               WHEN 'md5' THEN md5
               WHEN 'Cloud_Storage_Path' THEN cloud_storage_path
               WHEN 'Data_Release' THEN data_release
               WHEN 'CDS_Release' THEN cds_release
               ELSE cell[attribute] END AS stored
    FROM stored_records
    JOIN data_dictionary USING (component)
)
SELECT component, column_name, data_type, count(*) AS row_count, count(stored) AS filled_cells,
       count(DISTINCT stored) AS distinct_values, coalesce(sum(length(stored)), 0)::BIGINT AS cell_chars
FROM stored_cells
GROUP BY ALL
