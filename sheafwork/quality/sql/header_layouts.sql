SELECT component, layout, count(*) AS upload_count, count(DISTINCT manifest_id) AS manifest_count,
       min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen
FROM upload_verdicts
JOIN (SELECT manifest_id, version_number, string_agg(header_name, '|' ORDER BY header_name) AS layout
      FROM upload_headers GROUP BY ALL) USING (manifest_id, version_number)
WHERE status = 'ok'
GROUP BY ALL
