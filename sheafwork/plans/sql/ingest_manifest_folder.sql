WITH counted AS (
    SELECT manifest_id, version_number AS manifest_version, coalesce(headers, 0) AS header_count,
           record_count, coalesce(cells, 0) AS filled_cells, coalesce(chars, 0)::BIGINT AS cell_chars
    FROM readable_uploads
    LEFT JOIN (SELECT manifest_id, version_number, count(*) AS headers
               FROM upload_headers GROUP BY ALL) USING (manifest_id, version_number)
    LEFT JOIN (SELECT manifest_id, version_number, count(*) AS cells, sum(length(cell_value)) AS chars
               FROM upload_cells GROUP BY ALL) USING (manifest_id, version_number)
)
SELECT manifest_id, center_code, record_count IS NULL AS malformed, header_count, record_count,
       filled_cells, cell_chars
FROM discover_manifests
LEFT JOIN counted USING (manifest_id, manifest_version)
WHERE manifest_version IS NOT NULL
