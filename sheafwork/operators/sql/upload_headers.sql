-- The distinct, non-empty header names of readable uploads, each with its first position.
SELECT manifest_id, version_number, submitted AS header_name, min(field) AS field
FROM upload_fields
JOIN readable_uploads USING (manifest_id, version_number)
WHERE row_idx = -1 AND submitted <> ''
GROUP BY ALL
