-- Each uploaded version once.
SELECT DISTINCT manifest_id, version_number, uploaded_at, uploaded_by, csv_text FROM manifest_files
