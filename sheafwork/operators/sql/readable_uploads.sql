-- The uploads that aren't malformed, with their number of data records.
SELECT manifest_id, version_number, uploaded_at, coalesce(max(row_idx) + 1, 0) AS record_count
FROM distinct_uploads
LEFT JOIN upload_fields USING (manifest_id, version_number)
WHERE (length(csv_text) - length(replace(csv_text, '"', ''))) % 2 = 0
GROUP BY manifest_id, version_number, uploaded_at
HAVING max(field) IS NOT DISTINCT FROM max(field) FILTER (row_idx = -1)
