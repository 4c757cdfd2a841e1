WITH runs AS (
    SELECT manifest_id, record_key, content, min(step) AS first_step, max(step) AS last_step
    FROM (SELECT *, step - row_number() OVER (PARTITION BY manifest_id, record_key, content ORDER BY step) AS run
          FROM version_records)
    GROUP BY manifest_id, record_key, content, run
)
SELECT r.manifest_id, record_key, f.version_number AS from_version, t.version_number AS to_version,
       f.uploaded_at AS valid_from, t.uploaded_at AS valid_to,
       coalesce(array_to_string([pair[1] || '=' || pair[2] FOR pair IN content], '|'), '') AS cells
FROM runs r
JOIN version_steps f ON f.manifest_id = r.manifest_id AND f.step = first_step
LEFT JOIN version_steps t ON t.manifest_id = r.manifest_id AND t.step = last_step + 1
