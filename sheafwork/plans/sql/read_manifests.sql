SELECT d.manifest_id, row_idx, header_name, cell_value
FROM discover_manifests d
JOIN upload_cells c ON c.manifest_id = d.manifest_id AND version_number = manifest_version
