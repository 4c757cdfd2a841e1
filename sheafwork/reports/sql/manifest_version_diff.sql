WITH compared AS (
    SELECT manifest_id, step, earlier, content AS later
    FROM version_records
    FULL JOIN (SELECT manifest_id, step + 1 AS step, record_key, content AS earlier
               FROM version_records) USING (manifest_id, step, record_key)
)
SELECT manifest_id, version_number, previous_version,
       count(later) FILTER (earlier IS NULL) AS added_records, count(earlier) FILTER (later IS NULL) AS removed_records,
       count(*) FILTER (earlier <> later) AS changed_records, count(*) FILTER (earlier = later) AS same_records
FROM version_steps
LEFT JOIN compared USING (manifest_id, step)
WHERE step > 1
GROUP BY ALL
