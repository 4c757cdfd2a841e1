-- The stored rows of the night of 2024-01-01, each with its table's column_count.
WITH manifest_files AS (FROM early_uploads), file_catalog AS (FROM early_catalog) FROM ({measured_records})
