SELECT entity_id, project_id, center, file_size, file_md5 AS md5, cloud_storage_path FROM live_files
