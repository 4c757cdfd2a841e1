-- Each readable version with its place among its manifest's versions, and its neighbours.
SELECT *, row_number() OVER by_version AS step, lag(version_number) OVER by_version AS previous_version
FROM readable_uploads
WINDOW by_version AS (PARTITION BY manifest_id ORDER BY version_number)
